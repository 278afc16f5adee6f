"""Finding benchmark items in training text, also where they were edited or reworded in part.

Rare n-grams of each item serve as seeds. A hash join on those seeds pairs passages with items, and
a Smith-Waterman alignment of their words scores each pair. The benchmark is broadcast one block of
checked size at a time. A single block needs no shuffle; the leaks of further ones are stored and joined.

An n-gram counts as rare by the chance that its words meet by accident, given their frequencies in the
whole corpus. Its own frequency would be the wrong measure: it grows with every leaked copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tierhouse.llm.arrays import (
    GOLDEN,
    KeySet,
    Tokens,
    as_lists,
    bounds_of,
    owners_of,
    plain_words,
    ranges,
    starts_run,
    tally,
)
from tierhouse.llm.columns import let, spare_name, text_digest, valid_text, with_fields
from tierhouse.llm.runtime import count_over_corpus, sliced_udf, store
from tierhouse.operators.joins import spread_join
from tierhouse.operators.unions import union_all

MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_BYTES = 8 * 1024**2
# Passages are screened about this many words at a time.
SCREENED_WORDS = 2**20
# Seeds found in the texts are paired with their items about this many pairs at a time.
PAIRED_SEEDS = 2**19

LEAKS = "array<struct<item_id: long, score: double, start_word: int, end_word: int>>"
LEAK_LISTS = pa.list_(
    pa.struct(
        {
            "item_id": "int64",
            "score": "double",
            "start_word": "int32",
            "end_word": "int32",
        }
    )
)


@dataclass(frozen=True)
class LeakRules:
    """What makes a seed, and what makes a leak.

    An n-gram of ``seed_words`` words is a seed if its chance per corpus word is at most ``max_chance``, or if it
    is in the rarer half of its item, or of the item's own, shared or template n-grams.

    It is shared if the whole benchmark uses it more than ``max_uses`` times, and belongs to a template if it is
    also used more than most n-grams of its item. A passage that makes up most of an item is thus no template,
    however many items have it.

    A leak must align as well as ``min_share`` of the item's words would unedited. That demand is raised to
    ``min_words``, or to all of a shorter item, and never exceeds ``sure_words``. A passage that has only
    template seeds must align as well as the whole template and ``min_share`` of the other words would.
    """

    seed_words: int = 3
    max_uses: int = 16
    max_chance: float = 1e-7
    min_share: float = 0.5
    min_words: int = 7
    sure_words: int = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``contaminated``, and as ``leaks`` each item of ``benchmark`` (``item_id``, ``text``) that a text holds.

    Words are runs of letters and digits, whatever their case and the punctuation between them. A leak
    has the ``item_id``, a ``score`` that is 1 for a full copy, and the ``start_word`` and exclusive
    ``end_word`` of the best passage, the first among equals.

    Null and empty texts are clean. Items of equal text count once, under their least id; items that are
    null or shorter than a seed match nothing. The result is the same for every ``block_bytes``.
    """
    earlier = spare_name()
    docs, leaks = _search(docs, benchmark, rules, block_bytes, earlier)
    result = let(
        leaks,
        lambda found: struct(
            (size(found) > 0).alias("contaminated"), found.alias("leaks")
        ),
    )
    return with_fields(docs, result).drop(earlier)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """The documents in which :func:`find_contamination` finds nothing, with their columns unchanged."""
    earlier = spare_name()
    docs, leaks = _search(docs, benchmark, rules, BLOCK_BYTES, earlier)
    return docs.filter(size(leaks) == 0).drop(earlier)


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules,
    block_bytes: int,
    earlier: str,
) -> tuple[DataFrame, Column]:
    """The documents with the leaks of all blocks but the last as ``earlier``, and an expression for all leaks."""
    items = benchmark.groupBy(valid_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    items = items.withColumn("block", pmod(xxhash64("text"), lit(blocks)))
    templates = store(_template_grams(items, rules), "templates")

    def index_of(block: int) -> Broadcast[SeedIndex]:
        own, overused = (
            rows.filter(col("block") == block).toArrow() for rows in (items, templates)
        )
        words = plain_words(own["text"].combine_chunks())
        index = SeedIndex(
            own["item_id"].to_pylist(),
            words,
            _frequencies(docs, words.hashes),
            overused,
            rules,
        )
        return docs.sparkSession.sparkContext.broadcast(index)

    def leaks_in(index: Broadcast[SeedIndex]) -> Column:
        return sliced_udf(
            docs.sparkSession, lambda texts: index.value.search(texts), LEAKS
        )(valid_text())

    stored, digest = [], spare_name()
    for index in map(index_of, range(blocks - 1)):
        found = docs.select(text_digest().alias(digest), leaks_in(index).alias("leaks"))
        stored.append(
            store(
                found.select(digest, explode("leaks").alias("leak")).distinct(), "leaks"
            )
        )
        index.unpersist()
    last = leaks_in(index_of(blocks - 1))
    if not stored:
        return docs, sort_array(last)
    by_text = union_all(stored).groupBy(digest).agg(collect_list("leak").alias(earlier))
    joined = spread_join(
        docs.withColumn(digest, text_digest()), by_text, [digest]
    ).drop(digest)
    return joined, sort_array(concat(coalesce(earlier, array().cast(LEAKS)), last))


def _template_grams(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Each ``gram`` with more than ``max_uses`` ``uses`` in all items, once for every ``block`` that has it."""

    def hashed_grams(texts: pa.Array) -> pa.Array:
        hashes, bounds = plain_words(texts).grams(rules.seed_words)
        return as_lists(hashes.view(np.int64), bounds)

    grams = items.withColumn(
        "grams",
        sliced_udf(items.sparkSession, hashed_grams, "array<long>")(col("text")),
    )
    counts = (
        grams.select("block", explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("uses"), collect_set("block").alias("blocks"))
    )
    return counts.filter(col("uses") > rules.max_uses).select(
        explode("blocks").alias("block"), "gram", "uses"
    )


def _uses(grams: Tokens, overused: pa.Table) -> np.ndarray:
    """The uses of each n-gram that is among the ``overused`` ones, and 1 for all others."""
    keys = overused["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    uses = np.ones(len(grams.hashes), np.int64)
    at, number = KeySet(keys[order]).find(grams.hashes)
    uses[at] = overused["uses"].to_numpy()[order[number]]
    return uses


def _frequencies(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """The share of all corpus words that each of these has, as if it had been seen once more."""
    vocabulary, numbers = np.unique(words, return_inverse=True)
    known = KeySet(vocabulary)

    def count(texts: pa.Array) -> np.ndarray:
        hashes = plain_words(texts).hashes
        return np.append(
            np.bincount(known.find(hashes)[1], minlength=len(known.keys)), len(hashes)
        )

    totals = count_over_corpus(docs, count, len(vocabulary) + 1) + 1
    return totals[numbers] / totals[-1]


class SeedIndex:
    """The seeds of some items, each with the items that have it and its first and last offset in them."""

    def __init__(
        self,
        item_ids: list[int | None],
        items: Tokens,
        frequencies: np.ndarray,
        overused: pa.Table,
        rules: LeakRules,
    ) -> None:
        self.item_ids = item_ids
        self.items = items
        self.seed_words = rules.seed_words
        self.lengths = np.diff(items.bounds)
        least = np.minimum(self.lengths, rules.min_words)
        needed = MATCH * np.clip(
            rules.min_share * self.lengths, least, rules.sure_words
        )
        self.item_words = KeySet(
            tally(_within_item(items.hashes, owners_of(items.bounds)))[0]
        )

        grams = items.grams(rules.seed_words)
        item = owners_of(grams.bounds)
        offset = np.arange(len(item)) - grams.bounds[item]
        chance = np.prod(
            [
                frequencies[items.bounds[item] + offset + step]
                for step in range(rules.seed_words)
            ],
            axis=0,
        )
        uses = _uses(grams, overused)
        shared = uses > rules.max_uses
        template = shared & (uses > _medians(uses, item))
        covered = np.unique(
            (items.bounds[item] + offset)[template, None] + np.arange(rules.seed_words)
        )
        fixed = np.diff(np.searchsorted(covered, items.bounds))
        self.needed = np.stack(
            [
                needed,
                np.maximum(
                    needed, MATCH * (fixed + rules.min_share * (self.lengths - fixed))
                ),
            ]
        )

        median = np.maximum(
            _medians(chance, item), _medians(chance, 3 * item + shared + template)
        )
        seeds = np.flatnonzero(chance <= np.maximum(median, rules.max_chance))
        seeds = seeds[np.argsort(grams.hashes[seeds], kind="stable")]
        firsts = np.flatnonzero(
            starts_run(grams.hashes[seeds]) | starts_run(item[seeds])
        )
        self.last_offset = np.maximum.reduceat(offset[seeds], firsts)
        seeds = seeds[firsts]
        self.item = item[seeds]
        self.first_offset = offset[seeds]
        self.template = template[seeds]
        keys, counts = tally(grams.hashes[seeds])
        self.seeds = KeySet(keys)
        self.postings = bounds_of(counts)

    def search(self, texts: pa.Array) -> pa.Array:
        """The leaks of each text."""
        words = plain_words(texts)
        leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for hits in self._hits(words):
            aligned: dict[bytes, tuple] = {}
            for text, item, template, low, high in self._promising(
                words, self._passages(words, *hits)
            ).tolist():
                own = self.items.hashes[
                    self.items.bounds[item] : self.items.bounds[item + 1]
                ]
                points, start, end = _align_once(own, words.hashes[low:high], aligned)
                if points >= self.needed[template, item]:
                    shift = low - int(words.bounds[text])
                    leak = (
                        self.item_ids[item],
                        points / (MATCH * len(own)),
                        start + shift,
                        end + shift,
                    )
                    leaks[text][item] = max(
                        leaks[text].get(item, leak),
                        leak,
                        key=lambda one: (one[1], -one[3]),
                    )
        return pa.array([list(found.values()) for found in leaks], LEAK_LISTS)

    def _hits(
        self, words: Tokens
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The text, word and posting of every seed in the texts, for some whole items at a time."""
        grams = words.grams(self.seed_words)
        at, seed = self.seeds.find(grams.hashes)
        at = at[np.argsort(seed)]
        text = np.searchsorted(grams.bounds, at, "right") - 1
        word = at - grams.bounds[text] + words.bounds[text]
        seed, counts = tally(seed)
        partners = self.postings[seed + 1] - self.postings[seed]
        posting = ranges(self.postings[seed], partners)
        firsts = bounds_of(counts)[:-1].repeat(partners)
        counts = counts.repeat(partners)
        item = self.item[posting]
        turn = np.cumsum(np.bincount(item, counts))[item] // PAIRED_SEEDS
        for number in np.unique(turn):
            some = turn == number
            hit = ranges(firsts[some], counts[some])
            yield text[hit], word[hit], posting[some].repeat(counts[some])

    def _passages(
        self, words: Tokens, text: np.ndarray, word: np.ndarray, posting: np.ndarray
    ) -> np.ndarray:
        """Rows of text, item, template or not, first word and end: all that an alignment through a seed can reach.

        Overlaps are merged, those of template seeds apart from the others.
        """
        item = self.item[posting]
        stretch = 1 - MATCH // GAP
        low = np.maximum(word - stretch * self.last_offset[posting], words.bounds[text])
        high = np.minimum(
            word + stretch * (self.lengths[item] - self.first_offset[posting]),
            words.bounds[text + 1],
        )

        group = 2 * item + self.template[posting]
        order = np.lexsort((low, group))
        text = text[order]
        group = group[order]
        low = low[order]
        high = high[order]
        lane = group * len(words.hashes)
        apart = starts_run(group)
        apart[1:] |= (lane + low)[1:] >= np.maximum.accumulate(lane + high)[:-1]
        firsts = np.flatnonzero(apart)
        ends = np.maximum.reduceat(high, firsts)
        return np.stack(
            [text[firsts], *np.divmod(group[firsts], 2), low[firsts], ends], axis=1
        )

    def _promising(self, words: Tokens, passages: np.ndarray) -> np.ndarray:
        """The passages that hold enough of their item's words to reach its score at all."""
        turn = np.cumsum(passages[:, 4] - passages[:, 3]) // SCREENED_WORDS
        kept = []
        for some in np.split(passages, np.flatnonzero(np.diff(turn)) + 1):
            _, item, template, low, high = some.T
            held, _ = self.item_words.find(
                _within_item(
                    words.hashes[ranges(low, high - low)], item.repeat(high - low)
                )
            )
            most = MATCH * np.diff(np.searchsorted(held, bounds_of(high - low)))
            kept.append(some[most >= self.needed[template, item]])
        return np.concatenate(kept)


def _within_item(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    return words + items.astype(np.uint64) * GOLDEN


def _medians(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The upper median of its group, for every value."""
    bounds = bounds_of(np.bincount(groups))
    return values[np.lexsort((values, groups))][
        (bounds[groups] + bounds[groups + 1]) // 2
    ]


def _align_once(
    item: np.ndarray, passage: np.ndarray, aligned: dict[bytes, tuple]
) -> tuple[int, int, int]:
    """:func:`align` two sequences that have a word in common, unless an equivalent pair was ``aligned`` before.

    Words that the other side lacks are all alike to an alignment, and it neither starts nor ends on one.
    Items and passages that differ only in such words therefore share their alignment.
    """
    theirs = np.flatnonzero(_among(passage, item))
    ours = np.flatnonzero(_among(item, passage))
    parts = (
        np.int64(len(ours)),
        ours - ours[0],
        item[ours],
        theirs - theirs[0],
        passage[theirs],
    )
    key = blake2b(b"".join(part.tobytes() for part in parts), digest_size=16).digest()
    if key not in aligned:
        aligned[key] = align(
            item[ours[0] : ours[-1] + 1], passage[theirs[0] : theirs[-1] + 1]
        )
    points, start, end = aligned[key]
    return points, start + int(theirs[0]), end + int(theirs[0])


def _among(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    others = np.sort(others)
    return others.take(others.searchsorted(words), mode="clip") == words


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The Smith-Waterman score of two word sequences, and where its alignment starts and ends in the passage."""
    points, rows, end = _best_cell(item, passage)
    return points, end - _best_cell(item[:rows][::-1], passage[:end][::-1])[2], end


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """The score, row and column of the best cell, the leftmost among equals. Only one row is held."""
    row = np.zeros(len(passage) + 1, np.int64)
    gaps = GAP * np.arange(len(row))
    best = (0, 0, 0)
    for number, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row - gaps) + gaps
        column = int(row.argmax())
        best = max(best, (int(row[column]), -column, -number))
    return best[0], -best[2], -best[1]
