"""Detect benchmark passages in training text using spaced seeds, which tolerate word substitutions.

Benchmark and training seeds are joined, and the words around each hit are then compared position by position.

A passage such as shared instructions can appear in many items and many documents. To avoid a join explosion,
each hit is joined once per distinct context, which represents the whole set of items containing it. Hot seeds,
those with many contexts, are refined on both sides into longer seeds that only true overlaps share.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tarmac.llm import spaced_seeds
from tarmac.llm.frames import select_id_and_text, join_on_skewed_key, exclude_ids
from tarmac.llm.spaced_seeds import (
    HOT_SEED_MARKER,
    SEED_COLUMNS,
    SeedFilter,
    SeedScheme,
)
from tarmac.operators.lookup import Lookup
from tarmac.workspace import materialise

# Log2 of the maximum size in bits (16 MB) of the Bloom filter that drops most training seeds before the join.
MAX_FILTER_BITS = 27
# A seed with more distinct contexts than this is refined.
MAX_CONTEXTS = 64


class Overlaps(NamedTuple):
    """Overlaps between documents and sets of benchmark items.

    `by_set` has one (doc_id, item_set, set_size, first_word, end_word) row per document and overlapping item set.
    The word range is end-exclusive and spans all overlaps for that row. `members` lists each set's items as
    (item_set, item_id). Sets are not necessarily disjoint.
    """

    by_set: DataFrame
    members: DataFrame

    def item_counts(self) -> DataFrame:
        """Return (doc_id, n_items) for each contaminated document, without expanding to document-item pairs.

        A document's sets are ranked by descending size, and each contributes the items not in an earlier set.
        That contribution is computed once for all documents that share the same prefix of sets.
        """
        doc_window = Window.partitionBy("doc").orderBy(desc("set_size"), "item_set")
        ranked = self.by_set.withColumn("doc", xxhash64("doc_id"))
        ranked = ranked.withColumns(
            {
                "turn": row_number().over(doc_window),
                "so_far": bit_xor("item_set").over(doc_window),
            }
        )
        members = materialise(
            self.members.select("item_set", xxhash64("item_id").alias("item"))
        )
        example = F.min(struct("doc", col("turn").alias("own_turn"), "item_set")).alias(
            "example"
        )
        examples = (
            ranked.filter(col("turn") > 1)
            .groupBy("so_far")
            .agg(example)
            .select("so_far", "example.*")
        )
        memberships = (
            examples.join(members, "item_set").drop("item_set").join(members, "item")
        )
        seen_items = memberships.join(
            ranked.drop("so_far"), ["doc", "item_set"]
        ).filter(col("turn") < col("own_turn"))
        seen_counts = seen_items.groupBy("so_far").agg(
            count_distinct("item").alias("known")
        )
        n_new_items = col("set_size") - coalesce("known", lit(0))
        return (
            ranked.join(seen_counts, "so_far", "left")
            .groupBy("doc_id")
            .agg(F.sum(n_new_items).alias("n_items"))
        )

    def by_item(self) -> DataFrame:
        """Return (doc_id, item_id, first_word, end_word) for auditing.

        Unlike the other outputs, this can grow to the cross product of documents and items.
        """
        pairs = join_on_skewed_key(self.by_set, self.members, "item_set").groupBy(
            "doc_id", "item_id"
        )
        return pairs.agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Overlaps:
    """Find overlaps, as defined by `scheme`, between documents and a benchmark table of (item_id, text).

    Words are runs of letters, digits and combining marks in any script; each kana or Han character is its own word.
    Matching ignores case, compatibility forms, invisible characters, punctuation and spacing. Every item with at
    least one word is searched for, so exclude trivial items from the benchmark. Rows with the same id, including
    null, are reported together. Texts are not truncated, null text is treated as empty, and other columns are
    ignored. If either table is empty, there are no overlaps.
    """
    scheme = scheme or SeedScheme()
    items, hot_seeds = _build_item_seeds(benchmark, scheme)
    item_set = xxhash64(bit_xor(xxhash64("item_id"))).alias("item_set")
    seed_index = materialise(
        items.groupBy("seed", "window", "theirs").agg(
            item_set, count("*").alias("set_size")
        )
    )
    n_seeds, windows = seed_index.agg(count("*"), collect_set("window")).first()
    hot_seed_keys = hot_seeds.select(
        explode(array("seed", col("seed").bitwiseXOR(HOT_SEED_MARKER)))
    )
    seed_filter = _build_seed_filter(
        seed_index.select("seed").union(hot_seed_keys), n_seeds
    )

    texts = select_id_and_text(docs, id_col, text_col, "id")
    hits = texts.mapInArrow(
        lambda batches: spaced_seeds.document_seeds(
            batches, scheme, windows, seed_filter
        ),
        SEED_COLUMNS,
    )
    checked_hits = _with_overlap(
        join_on_skewed_key(hits, seed_index.drop("window"), "seed"), scheme
    )
    by_set = checked_hits.groupBy(
        col("id").alias("doc_id"), "item_set", "set_size"
    ).agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
    set_keys = seed_index.groupBy("item_set").agg(
        F.min(struct("seed", "theirs")).alias("key")
    )
    members = items.join(
        set_keys.select("item_set", "key.*"), ["seed", "theirs"]
    ).select("item_set", "item_id")
    return Overlaps(materialise(by_set.filter(col("first_word").isNotNull())), members)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that overlap a benchmark item and return the rest unchanged.

    Rows that share an id are kept or dropped together. Rows with a null id are checked individually by text.
    """
    contaminated_ids = find_overlaps(
        docs, benchmark, scheme, id_col, text_col
    ).by_set.select("doc_id")
    clean = exclude_ids(docs, contaminated_ids.distinct(), id_col)
    if contaminated_ids.filter(col("doc_id").isNull()).isEmpty():
        return clean
    text_hash = xxhash64(col(text_col))
    null_id_docs = docs.filter(col(id_col).isNull()).select(
        text_hash.alias("doc_id"), col(text_col).alias("text")
    )
    matches = find_overlaps(null_id_docs, benchmark, scheme).by_set.select("doc_id")
    return clean.join(
        matches,
        clean[id_col].isNull() & (xxhash64(clean[text_col]) == matches["doc_id"]),
        "left_anti",
    )


def _build_item_seeds(
    benchmark: DataFrame, scheme: SeedScheme
) -> tuple[DataFrame, DataFrame]:
    """Return distinct (item_id, seed, window, theirs) rows, and the hot seeds that refined seeds replace in them."""
    texts = select_id_and_text(benchmark, "item_id", "text", "id")
    seeds = materialise(
        texts.mapInArrow(
            lambda batches: spaced_seeds.item_seeds(batches, scheme), SEED_COLUMNS
        )
    )
    context_counts = seeds.groupBy("seed").agg(
        count_distinct("context").alias("contexts")
    )
    hot_seeds = materialise(
        context_counts.filter(col("contexts") > MAX_CONTEXTS).select("seed")
    )
    if not hot_seeds.isEmpty():
        lookup = Lookup.measured(hot_seeds)
        coarse = lookup.attach(seeds, ["seed"], "left_semi")
        refined = coarse.mapInArrow(
            lambda batches: spaced_seeds.refine_item_seeds(batches, scheme),
            SEED_COLUMNS,
        )
        seeds = lookup.attach(seeds, ["seed"], "left_anti").unionByName(
            materialise(refined)
        )
    items = seeds.select(
        col("id").alias("item_id"), "seed", "window", col("context").alias("theirs")
    )
    return items.distinct(), hot_seeds


def _build_seed_filter(seeds: DataFrame, n_seeds: int) -> SeedFilter:
    """Build a Bloom filter of the seeds. Saturation only lets more false positives through to the join."""
    index_bits = min(MAX_FILTER_BITS, max(16, (256 * n_seeds).bit_length()))
    positions = array(
        shiftrightunsigned("seed", 64 - index_bits),
        col("seed").bitwiseAND((1 << index_bits) - 1),
    )
    masks = seeds.select(explode(positions).alias("place")).groupBy(
        shiftright("place", 6).alias("word")
    )
    masks = masks.agg(
        expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")
    ).toArrow()
    words = np.zeros(1 << index_bits - 6, "<i8")
    words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    bitset = seeds.sparkSession.sparkContext.broadcast(words.view(np.uint8))

    def is_set(positions: np.ndarray) -> np.ndarray:
        return (
            bitset.value[(positions >> 3).view(np.int64)]
            >> (positions.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    def find_candidate_indices(seeds: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(is_set(seeds >> 64 - index_bits))
        return indices[is_set(seeds[indices] & (1 << index_bits) - 1)]

    return find_candidate_indices


def _with_overlap(pairs: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Add `first_word` and `end_word`, the bounds of the overlaps around each hit, or null if there are none.

    Comparing the two contexts produces bitmasks with one bit per word. Each window is a slice of those masks.
    """

    def build_mask(predicate: str) -> Column:
        return expr(
            " + ".join(
                f"if({predicate.format(at=i)}, {1 << i}L, 0L)"
                for i in range(len(scheme.context))
            )
        )

    masks = {
        "differs": build_mask("context[{at}] != theirs[{at}]"),
        "absent": build_mask("context[{at}] = 0 OR theirs[{at}] = 0"),
    }
    shifts = []
    for shift in range(1 - scheme.context.start):
        window_mask = expr(f"shiftleft(shiftleft(1L, window) - 1, {shift})")
        n_mismatches, n_missing = (
            bit_count(col(name).bitwiseAND(window_mask)) for name in masks
        )
        within_tolerance = (
            n_mismatches * scheme.window <= col("window") * scheme.substitutions
        )
        shifts.append(when(within_tolerance & (n_missing == 0), shift))
    origin = col("position") + scheme.context.start
    first = origin + array_min(array(*shifts))
    end = origin + array_max(array(*shifts)) + col("window")
    return pairs.withColumns(masks).withColumns({"first_word": first, "end_word": end})
