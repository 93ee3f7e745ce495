"""Find secrets in texts: known forms by pattern, and unknown ones because they look random.

A long run of letters and digits is read in the encoding that its characters suggest. Three tests ask whether
its symbols are evenly spread, whether high and low ones alternate as they would by chance, and whether
neighbours are unrelated. Words, numbers and paths fail them. A key may stand behind a path or a title, so the
parts of a run between slashes, hyphens and the like are tested too. All runs of the corpus are judged together: a
false-discovery rate per length class decides which runs are proven not to be random, because short runs
give the tests less to go by. What is left is reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.workspace import reread, run_dir, ship_by_value, table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: At least 16 and 32 characters. A shorter run can't hold a longer match, so this finds what a search for runs
#: of any length and a check of their length would.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Runs that may be secrets of an unknown form, then their parts, each kind inside the one before it. The tests
#: can't tell shorter runs from words with numbers.
RUNS = tuple(re.compile(rf"[A-Za-z0-9{signs}]{{24,}}={{0,2}}") for signs in ("+/_-", "+_-", "+", ""))
#: The encodings they are read in, narrowest first.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: Share of random runs among those that are ruled out, at most.
FALSE_DISCOVERIES = 0.05
#: P-values are gathered in so many steps of a tenth of a power of ten.
P_STEPS = 300


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str) -> float | None:
    """P-value of the run being random in its encoding; null for runs that fit no encoding or lack letters or
    digits, as words and numbers do."""
    run = run.rstrip("=")
    if run.isalpha() or not any(c.isalpha() for c in run) or not any(c.isdigit() for c in run):
        return None
    encoding = next((e for e in ENCODINGS if set(run) <= set(e)), None)
    if encoding is None:
        return None
    size, n = len(encoding), len(run)
    symbols = np.array([encoding.index(c) for c in run], float)
    # Evenness, over eight classes of symbols so that short runs fill them; Wilson-Hilferty for the tail.
    classes = np.bincount((symbols * 8 // size).astype(int), minlength=8)
    expected = np.bincount(np.arange(size) * 8 // size, minlength=8) * n / size
    chi = float(((classes - expected) ** 2 / expected).sum())
    even = 0.5 * math.erfc(((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63) / math.sqrt(2))
    high = symbols >= size / 2
    n_high, n_low = int(high.sum()), int(n - high.sum())
    if not n_high or not n_low:
        return 0.0
    mean = 1 + 2 * n_high * n_low / n
    deviation = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    turns = _two_sided((1 + int((high[1:] != high[:-1]).sum()) - mean) / deviation)
    centred = symbols - symbols.mean()
    related = _two_sided(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9)) * math.sqrt(n))
    # Fisher's combination of the three.
    half = -sum(math.log(max(p, 1e-100)) for p in (even, turns, related))
    return math.exp(-half) * (1 + half + half * half / 2)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every secret of a known form, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def possible_runs(text: str, known: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Runs outside the ``known`` spans that fit an encoding, and such parts of runs, with length class and p-value
    step; ``around`` has those of the longer runs that hold the part."""
    for whole in RUNS[0].finditer(text):
        near = [(start, end) for start, _, end in known if start < whole.end() and whole.start() < end]
        spans = {whole.span()} | {m.span() for part in RUNS[1:] for m in part.finditer(text, *whole.span())}
        around: list[dict] = []
        for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
            while around and around[-1]["end"] <= start:
                around.pop()
            if any(a < end and start < b for a, b in near) or (p := randomness(text[start:end])) is None:
                continue
            step = min(P_STEPS, int(-10 * math.log10(max(p, 1e-100))))
            run = {"start": start, "kind": 3, "end": end, "size": (end - start).bit_length(), "step": step}
            yield run | {"around": [{"size": r["size"], "step": r["step"]} for r in around]}
            around.append(run)


def _scan(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` spans and possible ``runs`` with their length class and p-value step."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        judged = [("size", pa.int32()), ("step", pa.int32())]
        run_type = pa.struct([*span, *judged, ("around", pa.list_(pa.struct(judged)))])
        for batch in batches:
            known, runs = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                spans = known_spans(text)
                known.append([dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans])
                runs.append(list(possible_runs(text, spans)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.list_(span)), pa.array(runs, pa.list_(run_type))], ["doc_id", "known", "runs"])

    ship_by_value(scan)
    span = "start int, kind int, end int"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id bigint, known array<struct<{span}>>, runs array<struct<{span}, size int, step int, around array<struct<size int, step int>>>>"
    )


def ruled_out_from(counts: dict[int, int], rate: float = FALSE_DISCOVERIES) -> int:
    """The lowest p-value step whose runs are proven not to be random (Benjamini-Hochberg)."""
    total, seen, lowest = sum(counts.values()), 0, P_STEPS + 1
    for step in sorted(counts, reverse=True):
        seen += counts[step]
        if 10 ** (-step / 10) * total <= rate * seen:
            lowest = step
    return lowest


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and ``spans`` of every row: arrays of start, kind and end (exclusive), counted in code
    points and ordered by start and kind. ``known`` has the secrets of a known form, ``spans`` all.

    Null and empty texts have none. A null ``doc_id`` stays null, repeated rows get equal spans, an empty
    table gives no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    scanned = reread(spark, _scan(documents), run_dir(spark, "secrets") + "/scanned")
    # A few length classes by at most P_STEPS steps, whatever the size of the corpus.
    counted = scanned.select(F.explode("runs").alias("run")).groupBy("run.size", "run.step").count().collect()
    by_size: dict[int, dict[int, int]] = {}
    for size, step, n in counted:
        by_size.setdefault(size, {})[step] = n
    limits = F.create_map(*[F.lit(x) for size, counts in sorted(by_size.items()) for x in (size, ruled_out_from(counts))]) if by_size else None

    def looks_random(run: Column) -> Column:
        return run["step"] < limits[run["size"]]

    # Of a run and its parts, the longest that looks random is reported.
    random = F.filter("runs", lambda run: looks_random(run) & ~F.exists(run["around"], looks_random)) if by_size else F.col("runs")
    plain = F.transform(random, lambda run: F.struct(run["start"].alias("start"), run["kind"].alias("kind"), run["end"].alias("end")))
    return scanned.select("doc_id", "known", F.sort_array(F.concat("known", plain)).alias("spans"))


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, checksum and list of the secrets in every document."""
    names = F.array(*[F.lit(kind) for kind in KINDS])

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("known", _of_kind(k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    found = secret_spans(table(spark, data_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
