"""Each job against reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from eventide.plans import audit, devices, enrichment, observations, records, sessions, text, trading
from tests import oracle

CASES = [
    (enrichment.asof_join_query, enrichment.ASOF_JOIN_SQL),
    (enrichment.unmatched_trades, enrichment.UNMATCHED_TRADES_SQL),
    (enrichment.prune_versions_query, enrichment.PRUNE_VERSIONS_SQL),
    (enrichment.asof_changelog_query, enrichment.ASOF_CHANGELOG_SQL),
    (enrichment.enrichment_quality_by_customer, enrichment.ENRICHMENT_QUALITY_BY_CUSTOMER_SQL),
    (enrichment.customer_history, enrichment.CUSTOMER_HISTORY_SQL),
    (audit.tag_late_query, audit.TAG_LATE_SQL),
    (audit.late_rows_by_source, audit.LATE_ROWS_BY_SOURCE_SQL),
    (devices.missing_heartbeat_alerts, devices.MISSING_HEARTBEAT_ALERTS_SQL),
    (devices.heartbeat_alert_summary, devices.HEARTBEAT_ALERT_SUMMARY_SQL),
    (observations.last_value_by_key, observations.LAST_VALUE_BY_KEY_SQL),
    (observations.key_partition, observations.KEY_PARTITION_SQL),
    (observations.key_skew_profile, observations.KEY_SKEW_PROFILE_SQL),
    (observations.tumbling_count_window, observations.TUMBLING_COUNT_WINDOW_SQL),
    (observations.render_array, observations.RENDER_ARRAY_SQL),
    (observations.sliding_count_window, observations.SLIDING_COUNT_WINDOW_SQL),
    (observations.pattern_match, observations.PATTERN_MATCH_SQL),
    (observations.pattern_outcomes, observations.PATTERN_OUTCOMES_SQL),
    (observations.count_window_pattern, observations.COUNT_WINDOW_PATTERN_SQL),
    (observations.union_window_sum, observations.UNION_WINDOW_SUM_SQL),
    (sessions.window_cogroup, sessions.WINDOW_COGROUP_SQL),
    (sessions.session_cogroup, sessions.SESSION_COGROUP_SQL),
    (sessions.session_span, sessions.SESSION_SPAN_SQL),
    (sessions.time_bucket, sessions.TIME_BUCKET_SQL),
    (sessions.union_all, sessions.UNION_ALL_SQL),
    (sessions.orphan_playback_summary, sessions.ORPHAN_PLAYBACK_SUMMARY_SQL),
    (text.tokenize, text.TOKENIZE_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (records.numeric_casts, records.NUMERIC_CASTS_SQL),
    (records.counter_gauge_batch, records.COUNTER_GAUGE_SQL),
    (records.ipv4_validation, records.IPV4_VALIDATION_SQL),
    (records.person_ips, records.PERSON_IPS_SQL),
    (records.new_file_feed_listing, records.NEW_FILE_FEED_SQL),
    (trading.split_fields, trading.SPLIT_FIELDS_SQL),
    (trading.parse_bids, trading.PARSE_BIDS_SQL),
    (trading.parse_positions, trading.PARSE_POSITIONS_SQL),
    (trading.quarantine_lines, trading.QUARANTINE_LINES_SQL),
    (trading.quarantine_summary, trading.QUARANTINE_SUMMARY_SQL),
    (trading.connect_streams, trading.CONNECT_STREAMS_SQL),
    (trading.notional_value, trading.NOTIONAL_VALUE_SQL),
    (trading.decay_start, trading.DECAY_START_SQL),
    (trading.ask_decay_curve, trading.ASK_DECAY_CURVE_SQL),
    (trading.tumbling_sum, trading.TUMBLING_SUM_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    got = oracle.spark_rows(job(spark, tables))
    want = oracle.duck_rows(sql, tables)
    assert not oracle.diff(got, want), oracle.diff(got, want)


def test_text_folder_jobs_match_documents(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    for d in docs:
        (tmp_path / f"{d.doc_id}.txt").write_text(d.text or "", encoding="utf-8", newline="")
    got = oracle.spark_rows(text.scan_text_folder(spark, str(tmp_path)))
    assert not oracle.diff(got, oracle.duck_rows(text.TEXT_SCAN_SQL, tables))
    lines = oracle.spark_rows(text.count_text_folder(spark, str(tmp_path)))
    assert lines == oracle.duck_rows(text.LINE_COUNT_SQL, tables)
