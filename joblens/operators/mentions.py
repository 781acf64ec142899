"""Join dotted names such as ``row1.id`` to the texts that mention them.

Comparing every name with every text in the same scope is cheapest for small scopes, but for large
ones it is quadratic and runs in a single task. Large scopes instead extract a few candidate
substrings from each text and match them with an equi-join:

* A *span* is a dot plus the words directly before and after it. A name's *anchor* is its first
  span, which is the whole name unless the name contains special characters.
* Wherever a text contains a name, the anchor is a substring of one of the text's spans, aligned on
  the dot. For a whole-word match, the anchor equals the span.
* The only candidates needed are therefore a text's spans or, for matches inside longer words, the
  substrings of those spans whose start and end fit some anchor in the scope.

The anchor is part of the join key, so a large scope is spread across all tasks. Candidates carry
only the text's id; the full text is shuffled once, to join it to the matched names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joblens.functions.text import WORD_CHARACTERS, extract_matches
from joblens.operators.merge import delete_matching, keep_matching, disable_broadcast
from joblens.operators.partitioning import find_hot_keys
from joblens.operators.snapshots import Snapshot, snapshot

# Scopes with at most this many names and texts combined are matched pairwise.
SMALL_SCOPE_ROWS = 2000

_WORD_PATTERN = f"[{WORD_CHARACTERS}]*+"
_SPAN_PATTERN = rf"{_WORD_PATTERN}\.{_WORD_PATTERN}"
# The spans of a.b.c overlap at b, so each match only consumes input up to the dot.
_NEXT_SPAN_PATTERN = rf"(?=({_SPAN_PATTERN})){_WORD_PATTERN}\."


def mentions(text_col: str, name: Column | str, *, whole_word: bool = False) -> Column:
    """Check whether the text contains ``name``, at word boundaries if ``whole_word`` is set."""
    if not whole_word:
        return F.contains(text_col, name)
    escaped = F.regexp_replace(name, r"\p{Punct}", r"\\$0")
    prefix = F.lit(rf"(?:\A|[^{WORD_CHARACTERS}])")
    suffix = F.lit(f"(?![{WORD_CHARACTERS}])")
    return F.regexp_like(text_col, F.concat(prefix, escaped, suffix))


def _extract_anchor() -> Column:
    return F.regexp_extract("_name", _SPAN_PATTERN, 0)


def _extract_spans(text_col: str) -> Column:
    return F.array_distinct(extract_matches(text_col, _NEXT_SPAN_PATTERN))


def _expand_span_candidates(
    names: DataFrame, spans: DataFrame, scope: list[str]
) -> DataFrame:
    """Expand each span into the substrings that could match an anchor in its scope.

    Candidates are filtered by first character and by the lengths before and after the dot.
    """
    anchor = F.col("_anchor")
    dot_pos = F.instr("_anchor", ".")
    # These sets stay small regardless of the number of names.
    head = F.struct(dot_pos.alias("_head"), anchor.substr(1, 1).alias("_first"))
    anchor_shapes = names.groupBy(*scope).agg(
        F.collect_set(head).alias("_heads"),
        F.collect_set(F.length(anchor) - dot_pos).alias("_tails"),
    )
    start_pos = dot_pos - F.col("_head") + 1
    return (
        spans.join(snapshot(anchor_shapes).lookup, scope)
        .select("*", F.inline("_heads"))
        .filter(
            (start_pos > 0) & (F.substring(anchor, start_pos, 1) == F.col("_first"))
        )
        .withColumn("_tail", F.explode("_tails"))
        .filter(dot_pos + F.col("_tail") <= F.length(anchor))
        .withColumn(
            "_anchor", F.substring(anchor, start_pos, F.col("_head") + F.col("_tail"))
        )
        .select(*spans.columns)
    )


def _join_by_anchor(
    names: DataFrame,
    texts: DataFrame,
    scope: list[str],
    text_col: str,
    whole_word: bool,
) -> DataFrame:
    names = names.distinct().withColumn("_anchor", _extract_anchor())
    texts = texts.withColumn("_text_id", F.xxhash64(text_col))
    spans = texts.select(
        *scope, "_text_id", F.explode(_extract_spans(text_col)).alias("_anchor")
    )
    if not whole_word:
        spans = _expand_span_candidates(names, spans, scope)
    # Put the anchor first in the join key: it is the most selective when sorting a large scope.
    candidates = disable_broadcast(names).join(spans.distinct(), ["_anchor", *scope])
    name_equals_anchor = F.col("_name") == F.col("_anchor")
    return (
        disable_broadcast(candidates)
        .join(_deduplicate_texts(texts), ["_text_id", *scope])
        .filter(name_equals_anchor | mentions(text_col, "_name", whole_word=whole_word))
        .drop("_anchor", "_text_id")
    )


def find_large_scopes(dfs: Sequence[DataFrame], scope: Sequence[str]) -> Snapshot:
    """Return the scopes that are too large for pairwise matching."""
    return find_hot_keys(dfs, scope, SMALL_SCOPE_ROWS)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    # Duplicate texts share all their join keys and compress too well for Spark to detect the skew.
    if "row_id" not in texts.columns:
        return texts.distinct()
    return texts.groupBy(*texts.drop("row_id").columns).agg(
        F.max("row_id").alias("row_id")
    )


def join_colocated_mentions(
    names: DataFrame,
    texts: DataFrame,
    scope: Sequence[str],
    name: Column,
    text_col: str,
    *,
    whole_word: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Join like ``join_mentions`` without a shuffle, for small scopes with identical bucketing."""
    scope_aliases = {column: f"_text_{column}" for column in scope}
    conditions = [
        F.col(column) == F.col(alias) for column, alias in scope_aliases.items()
    ]
    conditions.append(mentions(text_col, "_name"))
    if whole_word:
        conditions.append(mentions(text_col, "_name", whole_word=True))
    # Precompute the name; in the join condition it would be re-evaluated for every text in scope.
    names = names.distinct().withColumn("_name", name)
    texts = texts.filter(F.col(text_col).contains(".")).withColumnsRenamed(
        scope_aliases
    )
    return (
        disable_broadcast(names)
        .join(texts, conditions, how)
        .drop("_name", *scope_aliases.values())
    )


def join_mentions(
    names: DataFrame,
    texts: DataFrame,
    scope: Sequence[str],
    name: Column,
    text_col: str,
    *,
    whole_word: bool = False,
    large: Snapshot | None = None,
) -> DataFrame:
    """Join each row of ``names`` to the ``texts`` in the same scope that mention it.

    ``name`` is evaluated on ``names`` and must contain a dot; ``text_col`` is a column of
    ``texts``. The two DataFrames must have only the ``scope`` columns in common. To reuse one
    ``find_large_scopes`` result across joins over the same scopes, pass it as ``large``.

    Treat the result as a set: duplicate counts are not meaningful, and among texts that differ only
    in ``row_id``, only the one with the highest ``row_id`` is guaranteed to appear.
    """
    scope = list(scope)
    names = names.withColumn("_name", name)
    texts = texts.filter(F.col(text_col).contains("."))

    def join_pairwise(names: DataFrame, texts: DataFrame) -> DataFrame:
        is_match = mentions(text_col, "_name")
        if whole_word:
            # The regex is compiled per pair, so only evaluate it when the text contains the name.
            is_match = F.when(is_match, mentions(text_col, "_name", whole_word=True))
            texts = _deduplicate_texts(texts.repartition(*scope))
        return (
            disable_broadcast(names.repartition(*scope).distinct())
            .join(texts, scope)
            .filter(is_match)
        )

    large = large or find_large_scopes([names, texts], scope)
    if not large.count:
        return join_pairwise(names, texts).drop("_name")
    large_keys = large.lookup.select(*scope)
    small_scope_matches = join_pairwise(
        delete_matching(names, large_keys), delete_matching(texts, large_keys)
    )
    large_scope_matches = _join_by_anchor(
        keep_matching(names, large_keys),
        keep_matching(texts, large_keys),
        scope,
        text_col,
        whole_word,
    )
    return small_scope_matches.unionByName(large_scope_matches).drop("_name")
