"""Detect secrets in text using known patterns and statistical randomness tests.

A key is drawn uniformly from the alphabet of its encoding; words, names and paths are not. Every
long token, and every long run of a narrower alphabet within one, goes through four tests of that
hypothesis and is reported if it passes. The scan uses only column expressions, and a secret's value
never leaves the task that reads it.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joblens.operators.snapshots import snapshot

# Regex for each kind of finding. Findings with the same start offset are listed in this order.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{16,}",
}
MIN_ASSIGNED_CHARS = 6
# Runs inside a token are also candidates, so that a path or a prefix does not hide a key.
_INNER_RUNS = {
    "base64_run": r"[A-Za-z0-9+/]{16,}",
    "base64url_run": r"[A-Za-z0-9_-]{16,}",
    "base62_run": r"[A-Za-z0-9]{16,}",
    "upper_hex_run": r"[0-9A-F]{20,}",
}

# Alphabets from narrowest to widest. A token's encoding is the first that contains all its symbols.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
# Single-case letters are far more likely a word than a key, so inferring these requires a digit.
_ENCODINGS_REQUIRING_DIGIT = ("base32", "base36", "upper_base36")
# Number of equal-width histogram bins for p-values below the false discovery rate.
_LEVELS = 1000


def _extract_pattern_matches(documents: DataFrame) -> DataFrame:
    """Extract each ``pattern``'s leftmost non-overlapping matches and the ``gap`` before each."""
    patterns = PATTERNS | _INNER_RUNS

    def extract_matches(name: str) -> Column:
        return F.regexp_extract_all("text", F.lit(patterns[name]), 0)

    def extract_inner_runs(name: str) -> Column:
        # Rescan the text only if such a run is a proper substring of one of its tokens.
        pattern = patterns[name]
        has_inner_run = F.exists(
            "random", lambda token: token.rlike(pattern) & ~token.rlike(f"^{pattern}$")
        )
        return F.when(has_inner_run, extract_matches(name)).otherwise(F.array())

    def zip_with_gaps(name: str) -> Column:
        gaps = F.slice(F.split("text", patterns[name]), 1, F.size(name))
        match_structs = F.zip_with(
            name,
            gaps,
            lambda value, gap: F.struct(
                F.lit(name).alias("pattern"),
                F.lit(name if name in PATTERNS else "random").alias("kind"),
                value.alias("value"),
                F.length(gap).alias("gap"),
            ),
        )
        return F.when(F.size(name) > 0, match_structs).otherwise(F.array())

    all_matches = F.concat(*map(zip_with_gaps, patterns))
    return (
        documents.select(
            "document",
            "text",
            *(extract_matches(name).alias(name) for name in PATTERNS),
        )
        .withColumns({name: extract_inner_runs(name) for name in _INNER_RUNS})
        .select("document", F.posexplode(all_matches).alias("ordinal", "match"))
        .select("document", "ordinal", "match.*")
    )


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) with the logistic formula of Bowling et al. (2009)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, 3)))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate P(X > statistic) with the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _test_randomness(matches: DataFrame, min_bits: int) -> DataFrame:
    """Add each candidate token's ``encoding`` and its ``p_value`` under the randomness tests."""
    token = F.col("value")
    alphabet = F.col("alphabet")
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")

    def match_encoding(name: str, symbols: str) -> Column:
        is_match = token.rlike(f"^[{re.escape(symbols)}]+$")
        if name in _ENCODINGS_REQUIRING_DIGIT:
            is_match &= token.rlike("[0-9]")
        is_long_enough = n >= min_bits / math.log2(len(symbols))
        tested_symbols = F.when(is_long_enough, symbols).alias("symbols")
        return F.when(is_match, F.struct(F.lit(name).alias("name"), tested_symbols))

    encoding = F.coalesce(
        *(match_encoding(name, symbols) for name, symbols in ENCODINGS.items())
    )
    with_encoding = matches.withColumn(
        "inferred", F.when(F.col("kind") == "random", encoding)
    ).select(
        "*",
        F.col("inferred.name").alias("encoding"),
        F.col("inferred.symbols").alias("alphabet"),
    )
    # Centre each symbol's index on the alphabet's midpoint, then multiply adjacent values.
    centred = F.transform(
        F.split(token, ""), lambda s: F.instr(alphabet, s) - (k + 1) / 2
    )
    n_pairs = F.size("centred") - 1
    products = F.zip_with(
        F.slice("centred", 1, n_pairs),
        F.slice("centred", 2, n_pairs),
        lambda a, b: a * b,
    )
    with_series = with_encoding.withColumn(
        "centred", F.when(alphabet.isNotNull(), centred)
    ).withColumn("products", F.when(alphabet.isNotNull(), products))

    # Chi-squared uniformity tests over symbols and over character classes (digit, uppercase, other).
    # A short token has too few repeats for the first test to detect unused parts of the alphabet.
    squared_counts = F.aggregate(
        F.array_distinct(F.split(token, "")),
        F.lit(0.0),
        lambda acc, symbol: acc + F.pow(n - F.length(F.replace(token, symbol)), 2),
    )
    symbol_p_value = _chi_squared_tail(squared_counts * k / n - n, k - 1)
    class_terms = F.array_compact(
        F.array(
            *(
                F.try_divide(
                    F.pow(F.regexp_count(token, F.lit(char_class)), 2),
                    n * F.regexp_count(alphabet, F.lit(char_class)) / k,
                )
                for char_class in ("[0-9]", "[A-Z]", "[^0-9A-Z]")
            )
        )
    )
    class_p_value = _chi_squared_tail(
        F.aggregate("class_terms", -n, lambda acc, term: acc + term),
        F.greatest(F.size("class_terms") - 1, F.lit(1)),
    )
    # Runs test around the midpoint: in a random token, half of all adjacent pairs change sign.
    sign_changes = F.size(F.filter("products", lambda product: product < 0))
    runs_p_value = 2 * _normal_tail(F.abs(2 * sign_changes - (n - 1)) / F.sqrt(n - 1))
    covariance = F.aggregate("products", F.lit(0.0), lambda acc, product: acc + product)
    serial_p_value = 2 * _normal_tail(
        F.abs(covariance) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    )

    # Combine the p-values with Simes' method, which holds even though the tests are correlated.
    p_values = F.array_sort(
        F.array(symbol_p_value, class_p_value, runs_p_value, serial_p_value)
    )
    combined_p_value = F.array_min(
        F.transform(p_values, lambda p, rank: p * 4 / (rank + 1))
    )
    return with_series.withColumn(
        "class_terms", F.when(alphabet.isNotNull(), class_terms)
    ).select(
        *matches.columns,
        "encoding",
        F.when(alphabet.isNotNull(), combined_p_value).alias("p_value"),
    )


def _filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep the tokens whose randomness is not rejected by the Benjamini-Hochberg procedure.

    The tests gain power with length, so the procedure is stratified by encoding and power-of-two
    length band. It uses a histogram of the p-values, which avoids sorting them.
    """
    stratum_cols = ["encoding", "length_band"]
    p_value_bin = F.least(
        F.ceil(F.col("p_value") / false_discovery_rate * _LEVELS), F.lit(_LEVELS + 1)
    )
    binned = tokens.withColumns(
        {
            "length_band": F.floor(F.log2(F.col("end") - F.col("start"))),
            "level": p_value_bin,
        }
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    cutoffs = (
        binned.groupBy(*stratum_cols, "level")
        .count()
        .withColumn("up_to_here", F.sum("count").over(stratum_window.orderBy("level")))
        .withColumn("tested", F.sum("count").over(stratum_window))
        .filter(F.col("level") * F.col("tested") <= _LEVELS * F.col("up_to_here"))
        .groupBy(*stratum_cols)
        .agg(F.max("level").alias("cutoff"))
    )
    # The cutoffs are safe to broadcast: at most one row per encoding and length band.
    return (
        binned.join(F.broadcast(cutoffs), stratum_cols, "left")
        .filter(F.col("level") > F.coalesce("cutoff", F.lit(-1)))
        .select(*tokens.columns)
    )


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans that are contained in another span of the same document."""
    span_window = Window.partitionBy("document").orderBy("start", F.desc("end"))
    max_prior_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_end = spans.withColumn("reach", F.coalesce(max_prior_end, F.lit(0)))
    return with_prior_end.filter(F.col("end") > F.col("reach")).drop("reach")


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = 0.01, min_bits: int = 80
) -> DataFrame:
    """Find the spans of secrets in each document's text.

    Matches of the ``assign``, ``access`` and ``hex`` patterns are always reported. An assignment
    span starts at its keyword and requires a value of at least ``MIN_ASSIGNED_CHARS`` characters. A
    ``random`` token is reported if it could encode ``min_bits`` and the tests do not reject it. At
    most ``false_discovery_rate`` of the rejected tokens are expected to be truly random. A run
    inside a token is tested the same way, and reported unless a reported token or run contains it.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``start``, ``end``
    (zero-based code point offsets, end exclusive), ``kind``, and for random tokens ``encoding`` and
    ``p_value``. Spans are sorted by start, then by kind, and spans of different kinds may overlap.
    A null or empty text has no spans, and long texts are scanned without truncation. Duplicate rows
    get the same spans, a null ``doc_id`` is allowed, other columns are ignored, and an empty input
    gives an empty result.
    """
    texts = documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
        "text",
    )
    assigned_value = F.regexp_extract("value", PATTERNS["assign"], 2)
    is_valid = (
        F.when(
            F.col("kind") == "assign", F.length(assigned_value) >= MIN_ASSIGNED_CHARS
        )
        .when(F.col("kind") == "random", F.col("p_value").isNotNull())
        .otherwise(True)
    )
    match_window = Window.partitionBy("document", "pattern").orderBy("ordinal")
    candidates = snapshot(
        _test_randomness(_extract_pattern_matches(texts), min_bits)
        .withColumns({"length": F.length("value"), "is_valid": is_valid})
        .drop("value")
        .repartition("document")
        .dropDuplicates(["document", "ordinal"])
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
        .filter(F.col("is_valid"))
        .withColumn("start", F.col("end") - F.col("length"))
        .select("document", "kind", "start", "end", "encoding", "p_value")
        .distinct()
    ).rows

    is_token = F.col("kind") == "random"
    findings = candidates.filter(~is_token).unionByName(
        _drop_nested_spans(
            _filter_random_tokens(candidates.filter(is_token), false_discovery_rate)
        )
    )
    kind_order = F.array_position(F.lit(list(PATTERNS)), F.col("kind"))
    span = F.struct("start", "end", "kind", "encoding", "p_value").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_order.alias("order"), span))
    )
    spans_by_document = findings.groupBy("document").agg(
        sorted_spans["span"].alias("spans")
    )
    return (
        texts.select("document")
        .join(spans_by_document, "document", "left")
        .select("document.doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans as ``kind:start:end``, with a digest of the pattern matches."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_matches = F.filter("spans", lambda span: span["kind"] != "random")
    return find_secrets(documents).select(
        "doc_id",
        count_spans("assign").alias("n_assign"),
        count_spans("access").alias("n_access"),
        count_spans("hex").alias("n_hex"),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random").alias("n_random"),
    )
