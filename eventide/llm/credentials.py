"""Find credentials in documents, by rules and by a small character network.

Rules find what has a fixed form: assignments to names such as ``password`` or ``api_key``,
access keys that start with AKIA, and long hexadecimal runs. Other tokens are candidates if they hold a digit
or follow a word such as "key" or "login", and a convolutional network in numpy judges it together with the
characters around it. The network learns from labelled findings; its scores are calibrated on
findings it has not seen, and its threshold is an even chance, or lower where it takes that to find
the wanted share of the true ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import documents, saved
from eventide.llm.models import fit_logistic, sigmoid

RULES = ("assign", "access", "hex")
NETWORK = "network"
#: An assignment names one of these words in any case; its value has six or more characters.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Candidates for the network: runs of these characters, at least MIN_TOKEN long, with a digit ...
TOKEN_TAIL = re.compile(r"\d[A-Za-z0-9+/_=-]*")
TOKEN_HEAD = re.compile(r"[A-Za-z+/_=-]*\Z")
MIN_TOKEN = 10
#: ... or within a few words of one that speaks of credentials.
CONTEXT_HINT = re.compile(r"pass(?:w|phrase|code)|pwd|secret|token|credential|login|\bkeys?\b")
NEAR = 40
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_TOKEN)
TOKEN_REST = re.compile(r"[A-Za-z0-9+/_=-]*")
#: What is certainly no credential: numbers and dates, and words in lower case or with one capital.
PLAIN = re.compile(r"[\d/_=+-]+|[A-Z]?[a-z]+(?:[-/][A-Za-z]?[a-z]+)*")
LONG_WORD = re.compile(r"\b[a-z]{%d,}\b" % MIN_TOKEN)
MASK = "[SECRET]"

#: Characters shown to the network: before the candidate, of the candidate, and after it.
BEFORE, INSIDE, AFTER = 24, 40, 8
ALPHABET = {c: i + 1 for i, c in enumerate("abcdefghijklmnopqrstuvwxyz0 =:\"'+/_-.,\n")}
WIDTH, FILTERS, REGIONS = 4, 16, (slice(0, 24), slice(24, 64), slice(64, 72))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """All rule matches as (kind, start, end), by start and then by kind."""
    found = []
    if ASSIGN_HINT.search(text.lower()):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], RULES.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of tokens that may be credentials, in order."""
    spans, done = set(), 0
    for m in TOKEN_TAIL.finditer(text):
        start, end = m.span()
        while start > done and TOKEN_HEAD.match(text[start - 1]) and text[start - 1:start].isascii():
            start -= 1
        done = end
        if end - start >= MIN_TOKEN:
            spans.add((start, end))
    low = text.lower()
    if len(low) > len(text):  # a few capitals become two characters
        low = "".join(c.lower()[0] for c in text)
    for hint in CONTEXT_HINT.finditer(low):
        word = TOKEN_REST.match(text, hint.end()).end()
        for m in TOKEN.finditer(text, word, word + NEAR):
            spans.add((m.start(), TOKEN_REST.match(text, m.end()).end()))
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not found or start >= found[-1][1]:
            found.append((start, end))
    return found


def window(text: str, start: int, end: int) -> str:
    """The fixed-width view of a candidate that the network reads."""
    inside = text[start:min(end, start + INSIDE)]
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0")
            + text[end:end + AFTER].ljust(AFTER, "\0"))


def _encoded(windows: list[str]) -> np.ndarray:
    """One-hot characters, with a channel for capitals; digits share a channel."""
    size = len(ALPHABET) + 2
    codes = np.zeros((len(windows), BEFORE + INSIDE + AFTER, size), np.float32)
    for i, w in enumerate(windows):
        for j, c in enumerate(w):
            if c != "\0":
                codes[i, j, ALPHABET.get("0" if c.isdigit() else c.lower(), 0)] = 1
                codes[i, j, -1] = c.isupper()
    return codes


def _patches(x: np.ndarray) -> np.ndarray:
    n = x.shape[1] - WIDTH + 1
    return np.concatenate([x[:, k:k + n] for k in range(WIDTH)], axis=2)


@dataclass(frozen=True)
class Network:
    """One convolution, the largest response per region, and a calibrated logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    threshold: float

    def _pooled(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        response = patches @ self.filters + self.bias
        parts = [response[:, r] for r in REGIONS]
        at = np.stack([p.argmax(axis=1) + r.start for p, r in zip(parts, REGIONS)], axis=1)
        return np.maximum(np.concatenate([p.max(axis=1) for p in parts], axis=1), 0), at

    def probability(self, windows: list[str]) -> np.ndarray:
        out = [np.zeros(0)]
        for i in range(0, len(windows), 512):
            pooled, _ = self._pooled(_patches(_encoded(windows[i:i + 512])))
            out.append(sigmoid(pooled @ self.output[:-1] + self.output[-1]))
        return np.concatenate(out)


def train(windows: list[str], labels: np.ndarray, recall: float = 0.98, epochs: int = 6,
          seed: int = 7) -> Network | None:
    """Fit the network to labelled windows; None unless both labels occur often enough to hold some out.

    Three quarters train the filters by Adam. The rest calibrates the output and sets the threshold
    to 0.5, or lower where that is needed to keep ``recall`` of the true findings.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(windows))
    labels = np.asarray(labels, float)
    cut = 3 * len(windows) // 4
    fit, rest = order[:cut], order[cut:]
    if any(len(set(labels[part])) < 2 for part in (fit, rest)):
        return None
    channels = (len(ALPHABET) + 2) * WIDTH
    params = [random.normal(0, 0.1, (channels, FILTERS)), np.zeros(FILTERS),
              random.normal(0, 0.1, len(REGIONS) * FILTERS + 1)]
    first, second, t = [0 * p for p in params], [0 * p for p in params], 0
    for _ in range(epochs):
        random.shuffle(fit)
        for i in range(0, len(fit), 64):
            part = fit[i:i + 64]
            patches = _patches(_encoded([windows[k] for k in part]))
            net = Network(*params, 0.5)
            pooled, at = net._pooled(patches)
            error = (sigmoid(pooled @ params[2][:-1] + params[2][-1]) - labels[part]) / len(part)
            back = np.outer(error, params[2][:-1]) * (pooled > 0)
            grads = [np.zeros_like(params[0]), back.reshape(-1, len(REGIONS), FILTERS).sum((0, 1)),
                     np.append(error @ pooled, error.sum())]
            for f in range(FILTERS):
                for r in range(len(REGIONS)):
                    grads[0][:, f] += back[:, r * FILTERS + f] @ patches[np.arange(len(part)), at[:, r, f]]
            t += 1
            for k, g in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                params[k] = params[k] - 0.01 * (first[k] / (1 - 0.9 ** t)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
    net = Network(*params, 0.5)
    raw = np.log(np.clip(p := net.probability([windows[k] for k in rest]), 1e-9, 1) / np.clip(1 - p, 1e-9, 1))
    scale, offset = fit_logistic(raw[:, None], labels[rest], ridge=0.01)
    output = params[2] * scale
    output[-1] += offset
    true = sigmoid(raw[labels[rest] == 1] * scale + offset)
    return Network(params[0], params[1], output, float(min(np.quantile(true, 1 - recall, method="lower"), 0.5)))


SCANNED = ("doc_id long, found array<struct<kind:string,start:long,end:long>>, "
           "open array<struct<start:long,end:long,window:string,plain:boolean>>, known array<string>, word string")


def scan(docs: DataFrame) -> DataFrame:
    """Rule matches and open candidates of every row of ``docs`` (doc_id, text).

    ``known`` holds the windows of rule matches, and ``word`` that of a long word, if there is one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                found = rule_spans(text)
                free = [(s, e) for s, e in candidates(text) if not any(a < e and s < b for _, a, b in found)]
                known = [window(text, e - len(v[-1]), e) for _, s, e in found
                         if (v := re.split(r"""[\s"':]""", text[s:e]))[-1]]
                rows.append((doc_id, [{"kind": k, "start": s, "end": e} for k, s, e in found],
                             [{"start": s, "end": e, "window": window(text, s, e),
                               "plain": bool(PLAIN.fullmatch(text, s, e))} for s, e in free], known,
                             (m := LONG_WORD.search(text)) and window(text, *m.span())))
            yield pd.DataFrame(rows, columns=["doc_id", "found", "open", "known", "word"], dtype=object)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, SCANNED)


def rule_labels(scanned: DataFrame) -> DataFrame:
    """Labelled findings (window, label) for a corpus nobody has labelled by hand.

    Rule matches are true findings; numbers, dates and ordinary words are false ones. All other
    candidates are left to the network.
    """
    known = scanned.select(F.explode("known").alias("window"))
    plain = scanned.select(F.explode("open").alias("c")).where("c.plain").select("c.window")
    words = scanned.where("word is not null").select("word")
    return (known.withColumn("label", F.lit(1))
            .union(plain.union(words).withColumn("label", F.lit(0))).distinct())


def learn(findings: DataFrame, max_examples: int = 6000) -> Network | None:
    """Train on at most about ``max_examples`` of ``findings`` (window, label), chosen by hash, half of each label.

    Every true finding is also shown after the text before a false one, so that the network learns what
    credentials look like and not only the names that stand before them.
    """
    chosen: dict[int, list[str]] = {0: [], 1: []}
    for label, n in findings.groupBy("label").count().collect():
        share = int(min(1.0, max_examples / 2 / n) * (1 << 62))
        picked = findings.where((F.col("label") == label) & (
            F.pmod(F.xxhash64("window"), F.lit(1 << 62)) < share)).collect()
        chosen[label] = sorted(r.window for r in picked)
    true, false = chosen[1], chosen[0]
    moved = [false[i * 7919 % len(false)][:BEFORE] + w[BEFORE:] for i, w in enumerate(true)] if false else []
    windows = true + moved + false
    return train(windows, np.arange(len(windows)) < len(true + moved)) if windows else None


def find(scanned: DataFrame, network: Network | None) -> DataFrame:
    """Add what the network flags to the rules' spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (SHA-256 of the rules' spans written as
    ``kind:start:end`` and joined by commas) and spans (all spans, written likewise). Offsets count
    code points. A null or empty text has no spans. Repeated rows give repeated results.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [(i, c) for i, row in enumerate(batch["open"]) for c in row]
            extra: dict[int, list] = {}
            if network and tokens:
                p = network.probability([c["window"] for _, c in tokens])
                for (i, c), x in zip(tokens, p):
                    if x >= network.threshold:
                        extra.setdefault(i, []).append((NETWORK, c["start"], c["end"]))
            rows = []
            for i, (doc_id, found) in enumerate(zip(batch["doc_id"], batch["found"])):
                base = [(f["kind"], f["start"], f["end"]) for f in found]
                every = sorted(base + extra.get(i, []), key=lambda s: (s[1], (*RULES, NETWORK).index(s[0])))
                text, spans = (",".join(f"{k}:{s}:{e}" for k, s, e in part) for part in (base, every))
                rows.append((doc_id, *[sum(k == r for k, _, _ in base) for r in RULES],
                             hashlib.sha256(text.encode()).hexdigest(), spans))
            yield pd.DataFrame(rows, columns=["doc_id", *[f"n_{r}" for r in RULES], "base_sha256", "spans"],
                               dtype=object)

    return scanned.select("doc_id", "found", "open").mapInPandas(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: Column, network: Network | None) -> Column:
    """The text with every secret replaced by a mark; null stays null."""
    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            spans = [(s, e) for _, s, e in rule_spans(text)]
            free = [(s, e) for s, e in candidates(text) if not any(a < e and s < b for a, b in spans)]
            if network and free:
                p = network.probability([window(text, s, e) for s, e in free])
                spans += [span for span, x in zip(free, p) if x >= network.threshold]
            out, at = [], 0
            for s, e in sorted(spans):
                if e > at:
                    out += [text[at:max(s, at)], MASK if s >= at else ""]
                    at = e
            return "".join(out) + text[at:]

        for batch in batches:
            yield pd.Series([clean(t) for t in batch], dtype=object)
    return mask(text)


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    scanned = saved(scan(documents(spark, tables_dir)), "secrets")
    return find(scanned, learn(rule_labels(scanned)))
