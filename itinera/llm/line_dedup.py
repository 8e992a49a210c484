"""Line-level deduplication: remove runs of lines that occur earlier in the corpus, using only built-in Spark functions.

Duplicates are found by winnowing (Schleimer, Wilkerson and Aiken, 2003) over line hashes:

1. In every window of ``min_run`` lines, the line with the minimum hash becomes a *seed*. Identical windows select the
   same line, so every repeated run contains a seed with a duplicate fingerprint.
2. Each seed is joined to the first occurrence of its fingerprint, and the match is extended in both directions using
   the hashes of the neighbouring lines, which are stored on the seed row.
3. A seed's window may match an earlier occurrence other than the first. Windows not covered by the extended match are
   therefore joined to their own first occurrence. This finds every duplicate without a pairwise self-join.
4. Adjacent matches overlap, so their union covers a run of any length. The covered lines are removed.

A line can be a whole paragraph, so a shorter window also qualifies if it has more than ``short_words`` words.
These *passages* skip winnowing: each becomes its own seed and is matched like the windows in step 3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from itinera.llm.documents import (
    DOC_KEY_COLUMNS,
    indices,
    pack_keyed_rows,
    select_keyed_texts,
    let,
    add_group_aggregates,
)
from itinera.sources.storage import prompt_shuffle_cleanup, stage

MIN_RUN = 3
SHORT_WORDS = 50

_TRIM_CHARS = " \t\r"


def find_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, short_words: int = SHORT_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, zero-based ``removed_lines`` and deduplicated ``text``.

    A line is removed if it belongs to a run of consecutive lines that also starts earlier, either in a document with
    a smaller id or in the same document. A run must have ``min_run`` lines, or fewer lines with more than
    ``short_words`` words in total. Words are split on ASCII whitespace. Lines are trimmed and compared by 64-bit hash.
    Blank lines are ignored when matching and are never removed. A null text has no lines and stays null. Rows with the
    same id and text count as one occurrence, so they get the same result and are not deduplicated against each other.
    """
    return _apply_line_removals(docs, min_run, short_words).select(
        "row.doc_id",
        size(_split_lines(col("row.text"))).cast("bigint").alias("n_lines"),
        "removed_lines",
        "text",
    )


def drop_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, short_words: int = SHORT_WORDS
) -> DataFrame:
    """Apply ``find_repeated_lines`` to the text, keeping all columns. Drop rows that lose all their non-blank lines."""
    is_fully_removed = (size("removed_lines") > 0) & (
        size("removed_lines") == size(_hash_nonblank_lines(col("row.text")))
    )
    deduped_df = _apply_line_removals(docs, min_run, short_words).filter(
        ~is_fully_removed
    )
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _apply_line_removals(docs: DataFrame, min_run: int, short_words: int) -> DataFrame:
    if min_run < 1:
        raise ValueError("A run has at least one line")
    minimizer_seeds = let(
        _hash_nonblank_lines(col("text"))["hash"],
        lambda hashes: _build_minimizer_seeds(hashes, min_run),
    )
    seeds_df = stage(
        select_keyed_texts(docs).select(*DOC_KEY_COLUMNS, inline(minimizer_seeds))
    )
    passages_df = stage(
        select_keyed_texts(docs).select(
            *DOC_KEY_COLUMNS,
            inline(_build_passage_seeds(col("text"), min_run, short_words)),
        )
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        matches_df = _find_repeated_ranges(seeds_df, passages_df, min_run)
    matched_lines_df = matches_df.select(
        *DOC_KEY_COLUMNS, explode(sequence("first", "last")).alias("place")
    )
    removals_df = matched_lines_df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("place")).alias("places")
    )

    text = col("row.text")
    removed_lines = col("removed_lines")
    line_numbers = when(isnull("places"), F.array()).otherwise(
        _take_elements(_hash_nonblank_lines(text)["number"], col("places"))
    )
    remaining_lines = let(
        _split_lines(text),
        lambda lines: _take_elements(
            lines, array_except(indices(size(lines)), removed_lines)
        ),
    )
    return (
        pack_keyed_rows(docs)
        .join(removals_df, DOC_KEY_COLUMNS, "left")
        .withColumn("removed_lines", line_numbers)
        .withColumn(
            "text",
            when(isnull("places"), text).otherwise(array_join(remaining_lines, "\n")),
        )
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(F.array())


def _split_trimmed_lines(text: Column) -> Column:
    return transform(_split_lines(text), lambda line: btrim(line, lit(_TRIM_CHARS)))


def _hash_nonblank_lines(text: Column) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line. The ``place`` column is an index into this array."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "",
            struct(line_number.alias("number"), xxhash64(line).alias("hash")),
        )

    return array_compact(transform(_split_trimmed_lines(text), hash_line))


def _take_elements(values: Column, positions: Column) -> Column:
    return let(
        values, lambda array: transform(positions, lambda position: array[position])
    )


def _build_minimizer_seeds(hashes: Column, min_run: int) -> Column:
    """Return each minimizer's ``place``, ``fingerprint`` and the hashes ``above`` and ``below`` it, nearest first."""

    def find_minimizer(start: Column) -> Column:
        window = F.slice(hashes, start + 1, min_run)
        return start + array_position(window, array_min(window)).cast("int") - 1

    def build_seed(position: Column) -> Column:
        n_above = least(position, lit(min_run - 1))
        return struct(
            position.alias("place"),
            hashes[position].alias("fingerprint"),
            reverse(F.slice(hashes, position - n_above + 1, n_above)).alias("above"),
            F.slice(hashes, position + 2, min_run - 1).alias("below"),
        )

    return transform(
        array_distinct(transform(indices(size(hashes) - min_run + 1), find_minimizer)),
        build_seed,
    )


def _build_passage_seeds(text: Column, min_run: int, short_words: int) -> Column:
    """Build seeds for windows with fewer than ``min_run`` lines and more than ``short_words`` words.

    Each seed is anchored at the window's first line, with the remaining line hashes in ``below``.
    """

    def hash_and_count_words(line: Column) -> Column:
        return struct(
            xxhash64(line).alias("hash"), regexp_count(line, lit(r"\S+")).alias("words")
        )

    def build_seeds_for_length(lines: Column, length: Column) -> Column:
        def exceeds_word_threshold(position: Column, n_lines: Column) -> Column:
            return (
                aggregate(
                    F.slice(lines, position + 1, n_lines)["words"],
                    lit(0),
                    lambda acc, x: acc + x,
                )
                > short_words
            )

        def needs_seed(position: Column) -> Column:
            # A window covered by two shorter passages is redundant: both match wherever the window does.
            return exceeds_word_threshold(position, length) & ~(
                exceeds_word_threshold(position, length - 1)
                & exceeds_word_threshold(position + 1, length - 1)
            )

        def build_seed(position: Column) -> Column:
            return struct(
                position.alias("place"),
                lines[position]["hash"].alias("fingerprint"),
                F.array().cast("array<bigint>").alias("above"),
                F.slice(lines, position + 2, length - 1)["hash"].alias("below"),
            )

        return transform(
            F.filter(indices(size(lines) - length + 1), needs_seed), build_seed
        )

    def build_all_seeds(lines: Column) -> Column:
        return flatten(
            transform(
                indices(lit(min_run - 1)),
                lambda n_below: build_seeds_for_length(lines, n_below + 1),
            )
        )

    return let(
        transform(array_remove(_split_trimmed_lines(text), ""), hash_and_count_words),
        build_all_seeds,
    )


def _find_repeated_ranges(
    seeds_df: DataFrame, passages_df: DataFrame, min_run: int
) -> DataFrame:
    """Return the ``first`` and ``last`` index of passages and runs of at least ``min_run`` lines that occur earlier."""
    position = col("place")
    lines_up = col("up")
    lines_down = col("down")
    extended_df = stage(
        _join_earliest_seed(seeds_df, ["fingerprint"])
        .withColumns(
            {
                "up": _count_matching_lines("above"),
                "down": _count_matching_lines("below"),
            }
        )
        .select(*seeds_df.columns, "up", "down")
    )
    # Each window containing a seed is identified by the number of its lines above the seed.
    uncovered_offsets = F.filter(
        indices(lit(min_run)),
        lambda n_above: (n_above > lines_up) | (min_run - 1 - n_above > lines_down),
    )
    windows_df = (
        extended_df.select(*seeds_df.columns, explode(uncovered_offsets).alias("up"))
        .withColumn("down", min_run - 1 - lines_up)
        .filter((lines_up <= size("above")) & (lines_down <= size("below")))
        .withColumns(
            {
                "above": F.slice("above", 1, lines_up),
                "below": F.slice("below", 1, lines_down),
            }
        )
        .unionByName(passages_df.withColumns({"up": lit(0), "down": size("below")}))
    )
    matches_df = extended_df.filter(lines_up + lines_down + 1 >= min_run).unionByName(
        _join_earliest_seed(windows_df, ["fingerprint", "above", "below"]).select(
            *extended_df.columns
        )
    )
    return matches_df.select(
        *DOC_KEY_COLUMNS,
        (position - lines_up).alias("first"),
        (position + lines_down).alias("last"),
    )


def _join_earliest_seed(seeds_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join each seed to the ``earliest`` seed with the same ``join_keys``, keeping only the later occurrences."""
    current_seed = struct(*DOC_KEY_COLUMNS, "place", "above", "below")
    duplicates_df = add_group_aggregates(
        seeds_df,
        join_keys,
        [*DOC_KEY_COLUMNS, "place"],
        col("count") > 1,
        earliest=(F.min, current_seed),
    )
    return duplicates_df.filter(current_seed > col("earliest"))


def _count_matching_lines(direction: str) -> Column:
    """Count the consecutive lines in the given direction that match between a seed and its earliest occurrence."""
    mismatches = zip_with(
        direction,
        f"earliest.{direction}",
        lambda current, earliest: coalesce(current != earliest, lit(True)),
    )
    return array_position(array_append(mismatches, True), True).cast("int") - 1
