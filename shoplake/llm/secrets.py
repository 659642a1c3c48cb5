"""Finding credentials in texts: known forms, and strings that look random.

Known forms are assignments to a secret-like name, access key ids and long
hexadecimal strings. Other credentials have no form but are random, which
language is not. Each long unbroken string is tested for randomness in the
encoding it seems to have, and a string is reported if, among strings of its
encoding and length that look as random, few can be ordinary text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.config import materialize

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"
KINDS = ("assign", "access", "hex", "random")

UUID = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"

# Alphabets of base16, base32, letters of one case with digits, and base64, the narrowest first; _ and - stand for + and / in addresses.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
BINS = 100  # steps of the randomness figure from 0 to 1


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), then)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, for whole numbers from 0 and a join such as a sum or the greater one.

    Appending to an array copies it, so blocks of about the root of the length
    are worked out first and then joined with all blocks before them.
    """
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
    append = lambda done, x: F.concat(done, F.array(join(last(done), x)))
    run = lambda part: F.aggregate(part, F.expr("cast(array() as array<int>)"), append)

    def blocks(all_values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(all_values))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_values), width), lambda first: run(F.slice(all_values, first, width)))

    def joined(parts: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), run(F.transform(F.slice(parts, 1, F.size(parts) - 1), last)))
        return F.flatten(F.zip_with(parts, before, lambda part, total: F.transform(part, lambda x: join(total, x))))

    return F.when(F.size(values) > 0, _let(_let(values, blocks), joined)).otherwise(F.expr("cast(array() as array<int>)"))


def _matches(text: Column, pattern: str, kind: int, length: Callable[[Column], Column]) -> Column:
    """Leftmost matches that do not overlap, as (start, kind, end, found), counted from 0 in the unit of `length`."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,found:string>>)")

    def placed(all_found: Column) -> Column:
        # The last part stands behind all matches.
        steps = F.zip_with(all_found, F.slice(between, 1, F.size(all_found)), lambda match, gap: length(gap) + length(match))
        span = lambda match, end: F.struct((end - length(match)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("found"))
        return F.zip_with(all_found, _running(steps, lambda a, b: a + b), span)

    return F.when(text.rlike(pattern), _let(found, placed)).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """Share of a normal distribution above z, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _randomness(symbols: Column, alphabet: Column) -> Column:
    """How well a string agrees with random draws from an alphabet: about uniform on 0 to 1 if it is random, near 0 if not.

    Combines three tests by Fisher's method: chi-squared for even use of the
    symbols, the number of runs in the upper and lower half of the alphabet,
    and the correlation of each symbol with the next.
    """
    k, n = F.char_length(alphabet), F.char_length(symbols).cast("double")
    without = lambda text, part: F.char_length(F.replace(text, part, F.lit("")))

    squares = _total(F.transform(F.split(alphabet, ""), lambda c: F.pow(n - without(symbols, c), F.lit(2.0))))
    # The cube root of chi-squared over its mean is close to normal.
    spread = 2 / (9 * (k - 1))
    uneven = (F.pow(F.greatest(k / n * squares - n, F.lit(0.0)) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)

    half = (k / 2).cast("int")
    halves = F.call_function("translate", symbols, alphabet, F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), half)))

    def runs(bits: Column) -> Column:
        ones = n - without(bits, F.lit("1"))
        changes = (n - without(bits, F.lit("01"))) / 2 + (n - without(bits, F.lit("10"))) / 2
        spread = lambda mean: F.abs(changes - mean) / F.sqrt(F.greatest((mean * mean - mean) / (n - 1), F.lit(1e-9)))
        return _let(2 * ones * (n - ones) / n, spread)

    values = F.transform(F.split(symbols, ""), lambda c: (F.instr(alphabet, c) - (k + 1) / 2).cast("double"))
    products = lambda v: F.zip_with(v, F.slice(v, 2, F.size(v)), lambda x, y: x * F.coalesce(y, F.lit(0.0)))
    serial = F.abs(_total(_let(values, products))) / F.sqrt(n) / ((k * k - 1) / 12)

    tails = F.array(_let(uneven, _normal_tail), 2 * _let(_let(halves, runs), _normal_tail), 2 * _let(serial, _normal_tail))
    surprise = _total(F.transform(tails, lambda p: -F.log(F.greatest(p, F.lit(1e-12)))))
    return _let(surprise, lambda s: F.exp(-s) * (1 + s + s * s / 2))


def _tested(span: Column) -> Column:
    """A candidate with its group (encoding and length to a power of two) and the bin of its randomness."""
    encodings = F.array(*(F.struct(F.lit(n).alias("number"), F.lit(a).alias("alphabet")) for n, a in enumerate(ALPHABETS)))
    fitting = lambda symbols: F.filter(encodings, lambda e: F.call_function("translate", symbols, e["alphabet"], F.lit("")) == "")
    # The dashes of a UUID stand at fixed places and are no symbols.
    symbols = F.when(span["found"].rlike(UUID), F.translate(span["found"], "-", "")).otherwise(F.translate(span["found"], "_-", "+/"))
    random = _let(symbols, lambda s: _let(fitting(s)[0], lambda e: F.struct(e["number"].alias("encoding"), _randomness(s, e["alphabet"]).alias("share"))))
    length = F.least(F.floor(F.log2(F.char_length(span["found"]))), F.lit(99))
    return _let(random, lambda r: F.struct(
        span["start"].alias("start"), F.lit(4).alias("kind"), span["end"].alias("end"),
        (r["encoding"] * 100 + length).cast("int").alias("group"), F.least(F.floor(r["share"] * BINS), F.lit(BINS - 1)).cast("int").alias("bin"),
    ))


def scan_texts(text: Column, length: Callable[[Column], Column] = F.char_length) -> tuple[Column, Column]:
    """Spans of known forms, as (start, kind, end) in order, and all candidates, as `_matches` gives them."""
    assigned = F.filter(_matches(text, ASSIGNED, 1, length), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGNED, 2)) >= 8)
    known = F.concat(assigned, _matches(text, ACCESS_KEY, 2, length), _matches(text, HEX, 3, length))
    known = F.array_sort(F.transform(known, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return known, _matches(text, CANDIDATE, 4, length)


def _apart(candidates: Column, known: Column) -> Column:
    """Candidates that overlap no known span.

    In order of the candidates' ends and the known spans' starts, a candidate
    is free if every known span before it ends by its start.
    """
    nothing = F.lit(None).cast("struct<start:int,kind:int,end:int,found:string>")
    event = lambda at, known_first, end, span: F.struct(at.alias("at"), F.lit(known_first).alias("order"), end.alias("end"), span.alias("span"))
    events = F.array_sort(F.concat(
        F.transform(candidates, lambda c: event(c["end"], 0, F.lit(0), c)),
        F.transform(known, lambda k: event(k["start"], 1, k["end"], nothing)),
    ))
    ends = lambda ordered: _running(ordered["end"], F.greatest)
    free = lambda e, end: F.when(end <= e["span"]["start"], e["span"])
    merged = _let(events, lambda ordered: F.filter(F.zip_with(ordered, ends(ordered), free), lambda c: c.isNotNull()))
    return F.when((F.size(known) > 0) & (F.size(candidates) > 0), merged).otherwise(candidates)


def with_secret_spans(docs: DataFrame, text_col: str = "text", length: Callable[[Column], Column] = F.char_length) -> DataFrame:
    """Add `_known` and the tested `_candidates` that overlap none of them to each row; a null text has none.

    Places count code points, or bytes if `length` is `octet_length`.
    """
    known, candidates = scan_texts(F.coalesce(F.col(text_col), F.lit("")), length)
    rows = docs.withColumn("_known", known).withColumn("_candidates", candidates)
    return rows.withColumn("_candidates", F.transform(_apart(F.col("_candidates"), F.col("_known")), _tested))


def random_bounds(scanned: DataFrame, false_share: float = 0.05, least: float = 0.02) -> dict[int, int]:
    """For each group of candidates the lowest bin to report.

    Random strings spread evenly over the bins, ordinary ones crowd the lowest.
    The upper half of the bins so tells how many random strings a group has,
    and from that what share of those above any bound is ordinary. The bound is
    the lowest, from `least` on, that keeps this share to `false_share`. A group
    with none is left out. One random string more than seen is assumed, so that
    a rare secret is not lost for want of others. Counts cover all rows; at most a few hundred groups
    of 100 bins reach the driver.
    """
    counts: dict[int, list[int]] = {}
    for row in scanned.select(F.explode("_candidates").alias("c")).groupBy("c.group", "c.bin").count().collect():
        counts.setdefault(row["group"], [0] * BINS)[row["bin"]] = row["count"]
    bounds = {}
    for group, bins in counts.items():
        random = 2 * (sum(bins[BINS // 2 :]) + 1) / BINS  # in each bin
        for bound in range(int(least * BINS), BINS // 2):
            above = sum(bins[bound:])
            if above and above - random * (BINS - bound) <= false_share * above:
                bounds[group] = bound
                break
    return bounds


def all_spans(bounds: dict[int, int]) -> Column:
    """Known forms and random strings together, in order."""
    at_least = F.create_map(*(F.lit(x) for pair in (bounds or {-1: 0}).items() for x in pair))
    random = F.filter("_candidates", lambda c: F.coalesce(c["bin"] >= at_least[c["group"]], F.lit(False)))
    return F.array_sort(F.concat("_known", F.transform(random, lambda c: F.struct(c["start"], c["kind"], c["end"]))))


def _written(spans: Column) -> Column:
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, `known` and `spans`, arrays of (start, kind, end) in code points, end exclusive.

    Kinds are numbered as in KINDS. `spans` holds the known forms and the
    random strings. A null or empty text has no spans; null ids and repeated
    rows stay; other columns are left out.
    """
    scanned = with_secret_spans(docs.select(F.col(id_col), F.col(text_col)), text_col).drop(text_col)
    scanned = materialize(scanned, "secret_spans")  # short rows; the texts are read once
    return scanned.select(id_col, F.col("_known").alias("known"), all_spans(random_bounds(scanned)).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put `mark` in place of every secret; overlapping spans count as one. All rows and columns stay.

    `n_chars`, where there is such a column, follows the new text. The texts
    are scanned twice, once for the bounds and once to redact, and never
    shuffled.
    """
    scanned = with_secret_spans(docs, text_col, F.octet_length)
    spans, text = all_spans(random_bounds(scanned)), F.col(text_col)

    def cut(data: Column, ends: Column) -> Column:
        part = lambda start, end: F.substring(data, start + 1, end - start).cast("string")
        kept = lambda span, at: F.when(span["start"] >= at, F.concat(part(at, span["start"]), F.lit(mark))).otherwise("")
        before = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
        rest = part(F.element_at(ends, -1), F.octet_length(data))
        return F.concat(F.array_join(F.zip_with("_spans", before, kept), ""), rest)

    # Bytes are cut, since a place in them is found without reading what stands before it.
    clean = _let(text.cast("binary"), lambda data: _let(_running(F.col("_spans.end"), F.greatest), lambda ends: cut(data, ends)))
    rows = scanned.withColumn("_spans", spans).withColumn(text_col, F.when(F.size("_spans") > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.size("_spans") > 0, F.char_length(text_col).cast("long")).otherwise(F.col("n_chars")))
    return rows.select(docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(1).alias("n_assign"), count(2).alias("n_access"), count(3).alias("n_hex"),
        F.sha2(_written(F.col("known")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"),
    )
