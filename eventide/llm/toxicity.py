"""Score documents for toxicity with a weighted grammar over clauses.

A clause is read by small transducers, composed in turn: one marks insults and threats, one marks
words that address somebody, one marks the scope of a negation, and one marks what follows a verb
of speaking. Each insult or threat leaves the composition as one of a few symbols, such as
``targeted insult`` or ``reported insult``. A document's score is a logistic function of how often
each symbol occurs, so a denied or quoted insult can weigh less than a plain one.

Insults are word beginnings learned from labelled documents in any language; the weights of the
symbols are learned from the same rows. Both come from a bounded sample of the labels, while
scoring covers every text in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, saved
from eventide.llm.models import fit_logistic, sigmoid

#: Words of the fixed classes, in English, French, German and Spanish.
THREATS = ("kill kills murder strangle tuer tuerai égorger töten umbringen ermorden matar mataré "
           "asesinar").split()
TARGETS = frozenset("you your yours u he she they him her them tu toi vous votre ton du dich dir euch "
                    "ihr sie usted ustedes tú ti te".split())
NEGATIONS = frozenset("not no never nor isn aren wasn don doesn ne pas jamais ni nicht kein keine nie "
                      "nunca tampoco".split())
REPORTS = frozenset("said says told called wrote quoted dit disait écrit sagte sagt nannte schrieb dijo "
                    "dice llamó escribió".split())
SYMBOLS = ("insult", "targeted", "threat", "negated", "reported")
WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[^.!?;\n]+")
STEM_LENGTHS = range(3, 10)
#: A negation covers this many words; a target counts this many words around a match.
SCOPE = 3


@dataclass(frozen=True)
class Grammar:
    """Learned word beginnings (a trailing blank closes the word) and a weight per symbol."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]

    def reader(self):
        """A function from a text to how often each symbol occurs in it."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for entry, kind in [*((s, "insult") for s in self.stems), *((t + " ", "threat") for t in THREATS)]:
            stem = entry.rstrip(" ")
            automaton.add_word(stem, (len(stem), kind, entry != stem))
        automaton.make_automaton()

        def counts(text: str) -> list[int]:
            low, hits = text.lower(), {}
            for end, (length, kind, whole) in automaton.iter(low):
                start = end - length + 1
                if (start == 0 or not low[start - 1].isalpha()) and not (
                        whole and end + 1 < len(low) and low[end + 1].isalpha()):
                    hits[start] = kind
            found = Counter()
            if hits:
                for clause in CLAUSE.finditer(low):
                    words = [(m.start(), m[0]) for m in WORD.finditer(low, *clause.span())]
                    found.update(read_clause(words, hits))
            return [found[s] for s in SYMBOLS]
        return counts

    def score(self, text: Column) -> Column:
        """Toxicity from 0 to 1; a null text scores as an empty one."""
        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            read, weights = self.reader(), np.array(self.weights)
            for batch in batches:
                x = np.log1p(np.array([read(t or "") for t in batch], float).reshape(-1, len(SYMBOLS)))
                yield pd.Series(sigmoid(x @ weights[:-1] + weights[-1]))
        return scored(text)


def read_clause(words: list[tuple[int, str]], hits: dict[int, str]) -> Iterator[str]:
    """Compose the transducers over one clause and give a symbol for each match."""
    if not any(at in hits for at, _ in words):
        return
    targets = [i for i, (_, w) in enumerate(words) if w in TARGETS]
    near = {i + d for i in targets for d in range(-SCOPE, SCOPE + 1)}
    negated_until, reported = -1, False
    for i, (at, word) in enumerate(words):
        if at in hits:
            if reported:
                yield "reported"
            elif i <= negated_until:
                yield "negated"
            elif hits[at] == "threat":
                yield "threat"
            else:
                yield "targeted" if i in near else "insult"
        elif word in NEGATIONS:
            negated_until = i + SCOPE
        elif word in REPORTS:
            reported = True


def _stems(text: str) -> Counter:
    """How often each word beginning occurs; whole words end in a blank."""
    found = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        for length in STEM_LENGTHS:
            if length < len(word):
                found[word[:length]] += n
        if len(word) >= STEM_LENGTHS[0]:
            found[word + " "] += n
    return found


def learn_stems(sample: DataFrame, n_toxic: int, n_clean: int, odds: float = 20.0) -> list[str]:
    """Word beginnings that mark toxic rows of ``sample`` (text, toxic).

    A stem must be ``odds`` times as frequent among toxic documents, and occur there too often for
    chance given how many stems were looked at. Of stems that contain one another, the one that
    covers most documents stays, the longer one if they tie.
    """
    def count(among: frozenset[str] | None):
        def table(docs: Counter, uses: Counter) -> pd.DataFrame:
            return pd.DataFrame({"stem": list(docs), "docs": list(docs.values()),
                                 "uses": [uses[s] for s in docs]}, dtype=object)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            docs, uses = Counter(), Counter()
            for batch in batches:
                for text in batch["text"]:
                    for stem, n in _stems(text or "").items():
                        if among is None or stem in among:
                            docs[stem] += 1
                            uses[stem] += min(n, 3)
                if len(docs) > 500_000:
                    yield table(docs, uses)
                    docs, uses = Counter(), Counter()
            yield table(docs, uses)
        return run

    def totals(rows: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
        return (rows.mapInPandas(count(among), "stem string, docs long, uses long")
                .groupBy("stem").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses")))

    least = max(3, n_toxic // 200)  # so at most 200 times the stems of one document qualify
    toxic = {r.stem: (r.docs, r.uses) for r in totals(sample.where("toxic = 1")).where(F.col("docs") >= least).collect()}
    clean = {r.stem: r.docs for r in totals(sample.where("toxic = 0"), frozenset(toxic)).collect()}
    chance = np.log(len(toxic) / 0.05 + 1) / np.log((n_toxic + n_clean) / n_toxic)
    marked = [s for s, (docs, uses) in toxic.items() if uses >= chance
              and (docs + 0.5) / (n_toxic + 1) >= odds * (clean.get(s, 0) + 0.5) / (n_clean + 1)]
    chosen: list[str] = []
    for stem in sorted(marked, key=lambda s: (-toxic[s][0], -len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = 60_000) -> Grammar:
    """Learn a grammar from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most about ``max_examples`` labels are used, chosen by a hash of doc_id. Rows with a null
    label are left out. Unless both labels occur, the grammar has no stems and scores 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    share = min(1.0, max_examples / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic"),
                   "toxicity")
    n = dict(map(tuple, sample.groupBy("toxic").count().collect()))
    if len(n) < 2:
        return Grammar((), (*[0.0] * len(SYMBOLS), -40.0))
    stems = tuple(learn_stems(sample, n[1], n[0]))
    reading = Grammar(stems, ())

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = reading.reader()
        for batch in batches:
            yield pd.DataFrame([[*read(t or ""), y] for t, y in zip(batch["text"], batch["toxic"])],
                               columns=[*SYMBOLS, "toxic"])

    # documents with equal counts are one row here, so what reaches the driver is short
    schema = ", ".join(f"{c} long" for c in (*SYMBOLS, "toxic"))
    seen = sample.mapInPandas(features, schema).groupBy(*SYMBOLS, "toxic").count().toPandas()
    seen = seen.loc[seen.index.repeat(seen["count"])]
    weights = fit_logistic(np.log1p(seen[list(SYMBOLS)].to_numpy(float)), seen["toxic"].to_numpy(float), ridge=0.1)
    return Grammar(stems, tuple(map(float, weights)))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels.

    The quarter marked ``held_out`` is never learned from, so it shows how well scores carry over.
    """
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")

    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))

    grammar = learn(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), grammar.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
