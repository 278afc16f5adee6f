"""Remove lines that duplicate an earlier line in the corpus, exactly or within a few word edits.

This is a deletion-neighbourhood join using built-in Spark functions. A variant of a line marks
``max_edits`` positions and deletes at most one word at each. Its key is a hash of the remaining words and
the positions. Two lines are within the edit distance limit if and only if they share a key, so all lines
with the same key are near-duplicates, and each only needs to be compared with the earliest. This avoids
all-pairs comparison within a group, and every group is reduced with partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_prepend,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tierhouse.llm.columns import (
    let,
    prefix_scan,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from tierhouse.llm.runtime import get_shuffle_partitions, store
from tierhouse.operators.joins import lookup_join

# Sort key for a line's position in the corpus. The first three fields identify its document.
LINE_POSITION_FIELDS = ("unnamed", "doc_id", "text_hash", "line_no")


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 5,
    count_as: str = "n_removed_lines",
) -> DataFrame:
    """Remove the :func:`duplicate_lines` from each ``text``, and add the number removed as column ``count_as``.

    All other lines are preserved, including blank ones. Null text remains null, and a document whose
    lines are all removed is kept with empty text.
    """
    doc_key_col = temp_column_name()
    removed_lines_col = temp_column_name()
    removals = (
        _find_duplicates(docs, max_edits, min_words)
        .groupBy(col("place").dropFields("line_no").alias(doc_key_col))
        .agg(sort_array(collect_list("place.line_no")).alias(removed_lines_col))
    )
    joined = docs.withColumn(doc_key_col, _document_key()).join(
        removals, doc_key_col, "left"
    )
    result = struct(
        when(col(removed_lines_col).isNull(), col("text"))
        .otherwise(_remove_lines(col(removed_lines_col)))
        .alias("text"),
        coalesce(array_size(removed_lines_col), lit(0)).cast("long").alias(count_as),
    )
    return with_struct_fields(joined, result).drop(doc_key_col, removed_lines_col)


def duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Find lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on ``\\n``, numbered from 0 and compared as word sequences, so matching ignores spacing
    but is case-sensitive. Two lines of at least ``min_words`` words are near-duplicates when they differ by
    at most ``max_edits`` word insertions, deletions or substitutions; a line of ``n`` words has about
    ``(2n) ** max_edits`` variants. Shorter lines require an exact match. Lines without words, and null
    or empty texts, never match.

    Lines are ordered by ``doc_id`` (nulls last), then by line number. Distinct texts with the same id are
    ordered by hash. Rows with the same id and text count as one document, not as duplicates of each other.

    Returns ``doc_id`` and ``line_no``, with the match's ``earlier_doc_id``, ``earlier_line_no`` and ``edits``.
    """
    return _find_duplicates(docs, max_edits, min_words).selectExpr(
        "place.doc_id",
        "place.line_no",
        "earlier.doc_id AS earlier_doc_id",
        "earlier.line_no AS earlier_line_no",
        "edits",
    )


def _find_duplicates(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = docs.select(
        _document_key().alias("document"), text_or_empty().alias("text")
    )
    lines = (
        texts.select(inline(array("document")), "text")
        .select(
            *LINE_POSITION_FIELDS[:3],
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .select(
            struct(*LINE_POSITION_FIELDS).alias("place"),
            explode(array(_normalize_whitespace(col("line")))).alias("line"),
        )
        .filter(col("line") != "")
        .select(
            "place",
            xxhash64("line").alias("high"),
            xxhash64(lit(0), "line").alias("low"),
            _hash_segments(col("line"), max_edits, min_words).alias("segments"),
        )
    )
    lines = store(lines, "lines")
    first_occurrences = lines.groupBy("high", "low").agg(
        F.min("place").alias("earlier"),
        first("segments").alias("segments"),
        count("*").alias("copies"),
    )
    first_occurrences = store(first_occurrences, "first-lines")
    repeated_lines = first_occurrences.filter("copies > 1").select(
        "high", "low", "earlier"
    )
    exact_duplicates = lookup_join(
        lines, repeated_lines, ["high", "low"], "inner"
    ).filter("place <> earlier")
    exact_duplicates = exact_duplicates.selectExpr(
        "place", "earlier", "0 AS edits"
    ).distinct()
    if not max_edits:
        return exact_duplicates
    candidates = _find_candidate_lines(
        texts,
        first_occurrences.selectExpr(
            "earlier AS place", "explode(segments) AS segment"
        ),
    )
    return exact_duplicates.unionByName(
        store(
            _find_near_duplicates(store(candidates, "suspects"), max_edits),
            "near-lines",
        )
    )


def _document_key() -> Column:
    fields = (col("doc_id").isNull(), col("doc_id"), xxhash64(text_or_empty()))
    return struct(
        *(
            field.alias(name)
            for field, name in zip(fields, LINE_POSITION_FIELDS, strict=False)
        )
    )


def _normalize_whitespace(line: Column) -> Column:
    """Trim the line and collapse whitespace to single spaces. Most lines are already normalized and skip the split."""
    needs_normalization = reduce(
        or_, (line.contains(whitespace) for whitespace in ("  ", *"\t\v\f\r"))
    )
    return when(needs_normalization, concat_ws(" ", split_words(line))).otherwise(
        trim(line)
    )


def _hash_segments(line: Column, max_edits: int, min_words: int) -> Column:
    """Hash segments of a line so that every near-duplicate shares at least one hash with it.

    Split the shorter of two near-duplicate lines into ``max_edits + 1`` segments. For some ``j``, segment ``j``
    is unchanged, with at most ``j`` edits before it and the rest after it. The first segment therefore keeps its
    offset from the start, the last keeps its offset from the end, and any other shifts by at most ``j`` words.
    """

    def hashes_for_width(width: Column) -> Column:
        def suffix(text: Column) -> Column:
            return call_function("substring_index", text, lit(" "), -width)

        def prefix(num_words: Column) -> Column:
            return call_function("substring_index", line, lit(" "), num_words)

        inner_segments = [
            (j, suffix(prefix((j + 1) * width + shift)))
            for j in range(1, max_edits)
            for shift in range(-j, j + 1)
        ]
        indexed_segments = [
            (0, prefix(width)),
            *inner_segments,
            (max_edits, suffix(line)),
        ]
        return array(*(xxhash64(lit(j), segment) for j, segment in indexed_segments))

    def hashes_for_word_count(word_count: Column) -> Column:
        match_lengths = sequence(
            greatest(word_count - max_edits, lit(min_words)), word_count
        )
        widths = array_distinct(
            transform(
                match_lengths, lambda length: (length / (max_edits + 1)).cast("int")
            )
        )
        return when(
            word_count >= min_words,
            array_distinct(flatten(transform(widths, hashes_for_width))),
        )

    return let(
        octet_length(line) - octet_length(replace(line, lit(" "))) + 1,
        hashes_for_word_count,
    )


def _find_candidate_lines(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return ``place`` and ``words`` for distinct lines that share a segment. Only these can share a variant."""
    shared_segments = (
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    line_numbers_by_doc = (
        lookup_join(segments, shared_segments, ["segment"], "left_semi")
        .groupBy(col("place").dropFields("line_no").alias("document"))
        .agg(collect_set("place.line_no").alias("numbers"))
    )
    selected_lines = let(
        split("text", "\n"),
        lambda lines: transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        ),
    )
    candidates = (
        texts.join(line_numbers_by_doc, "document")
        .select("document.*", inline(selected_lines))
        .distinct()
    )
    return candidates.select(
        struct(*LINE_POSITION_FIELDS).alias("place"),
        split_words(col("line")).alias("words"),
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``key`` of every deletion variant, with its line's position as ``place``.

    A variant's hash is the XOR of ``hash(position, word)`` over its words. ``sums_d[i]`` is the prefix XOR
    of the first ``i`` words shifted left by ``d`` positions, so the cost per variant is independent of line length.
    """

    def prefix_xor(shift: int) -> Column:
        hashes = transform("words", lambda word, i: xxhash64(i - shift, word))
        return prefix_scan(
            concat(array(lit(0).cast("long")), hashes),
            lambda left, right: left.bitwiseXOR(right),
        )

    def range_xor_sql(end: str) -> str:
        cases = " ".join(
            f"WHEN {d} THEN sums_{d}[{end}] ^ sums_{d}[start]"
            for d in range(max_edits + 1)
        )
        return f"(CASE deleted {cases} END)"

    prefix_cols = [f"sums_{shift}" for shift in range(max_edits + 1)]
    passthrough_cols = ("place", "size", *prefix_cols)
    variants = lines.select(
        "place",
        size("words").alias("size"),
        inline(
            array(
                struct(
                    *(
                        prefix_xor(shift).alias(name)
                        for shift, name in enumerate(prefix_cols)
                    )
                )
            )
        ),
    ).selectExpr(*passthrough_cols, "0 AS start", "0 AS deleted", "0L AS key")
    for edit_index in range(max_edits):
        # An even ``cut`` marks a gap between words; an odd one marks a word to delete.
        variants = variants.selectExpr(
            "*", "explode(sequence(2 * start, 2 * size)) AS cut"
        ).selectExpr(
            *passthrough_cols,
            "shiftright(cut + 1, 1) AS start",
            "deleted + cut % 2 AS deleted",
            f"key ^ {range_xor_sql('shiftright(cut, 1)')} ^ xxhash64('mark', {edit_index}, shiftright(cut, 1) - deleted) AS key",
        )
    return variants.selectExpr("place", f"key ^ {range_xor_sql('size')} AS key")


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    variants = _generate_deletion_variants(
        lines.repartition(get_shuffle_partitions(lines.sparkSession), "place"),
        max_edits,
    )
    shared_keys = store(
        variants.groupBy("key").count().filter("count > 1").select("key"), "shared-keys"
    )
    shared_variants = store(
        lookup_join(variants, shared_keys, ["key"], "left_semi"), "shared-variants"
    )
    earliest_by_key = shared_variants.groupBy("key").agg(
        F.min("place").alias("earlier")
    )
    candidates = (
        lookup_join(shared_variants, earliest_by_key, ["key"])
        .filter("place <> earlier")
        .select("place", "earlier")
        .distinct()
    )
    line_pairs = lookup_join(
        lookup_join(candidates, lines, ["place"]),
        lines.toDF("earlier", "earlier_words"),
        ["earlier"],
    )
    verified = _with_edit_distance(line_pairs, max_edits).filter("edits IS NOT NULL")
    return (
        verified.groupBy("place")
        .agg(F.min(struct("earlier", "edits")).alias("best"))
        .select("place", "best.*")
    )


def _with_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Add the edit distance between ``words`` and ``earlier_words`` as ``edits``, or null if above ``max_edits``.

    Uses Ukkonen's algorithm: for each diagonal of the edit distance matrix, ``reach`` stores how many
    words can be matched with the edits allowed so far.
    """
    left_size = size("words")
    right_size = size("earlier_words")

    def extend_diagonal(start: Column, diagonal: int) -> Column:
        end = least(left_size, right_size - diagonal)
        start = when(start > end, end).otherwise(start)
        left = F.slice("words", start + 1, end - start)
        right = F.slice("earlier_words", start + diagonal + 1, end - start)
        word_matches = array_append(zip_with(left, right, lambda x, y: x == y), False)
        return when(
            start >= max(0, -diagonal),
            start + array_position(word_matches, False).cast("int") - 1,
        )

    def get_reach(diagonal: int | Column) -> Column:
        return get("reach", diagonal + max_edits)

    diagonals = range(-max_edits, max_edits + 1)
    pairs = pairs.withColumn("edits", lit(None).cast("int"))
    starts = [lit(None if diagonal else 0).cast("int") for diagonal in diagonals]
    for edits in range(max_edits + 1):
        reach = array(
            *(
                extend_diagonal(start, diagonal)
                for start, diagonal in zip(starts, diagonals, strict=True)
            )
        )
        pairs = pairs.withColumn("reach", explode(array(reach)))
        pairs = pairs.withColumn(
            "edits",
            coalesce(
                "edits", when(get_reach(right_size - left_size) == left_size, edits)
            ),
        )
        starts = [
            greatest(
                get_reach(diagonal - 1),
                get_reach(diagonal) + 1,
                get_reach(diagonal + 1) + 1,
            )
            for diagonal in diagonals
        ]
    return pairs


def _remove_lines(line_numbers: Column) -> Column:
    """Return ``text`` without the lines at ``line_numbers``, which must be sorted."""

    def get_remaining_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(line_numbers, -1)
        upper_bounds = array_append(line_numbers, size(lines))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda low, high: F.slice(lines, low + 2, high - low - 1),
            )
        )

    return concat_ws("\n", let(split("text", "\n"), get_remaining_lines))
