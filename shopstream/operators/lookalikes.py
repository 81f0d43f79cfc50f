"""Detect near-duplicates of confirmed spam using the Jaccard similarity of their word sets.

Candidates are generated by prefix and positional filtering, with each text's words sorted rarest first. Similar texts
can skip only a few words before their first shared word, so a pair is compared only if it shares an early word and
both texts have enough words remaining. Near misses use up their skips on differing words and are never paired.
When even the rarest words are common, many texts still collide by chance. Compact bit sketches prune those false
positives within the join, so they are neither shuffled nor materialized. There are no false negatives.
"""

from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shopstream.functions.text import ascii_words
from shopstream.operators.joins import join_group_aggregates, lookup_join
from shopstream.scratch import materialize

MIN_SIMILARITY = Fraction(4, 5)
MIN_WORDS = 5

# Extending a prefix by one word costs roughly this many comparisons per possible extension.
_COMPARISONS_PER_STEP = 4

# An exact comparison costs at least this many sketch checks. Sketches are not selective for longer texts.
_SKETCH_TESTS_PER_COMPARISON = 64
_MAX_SKETCHED_WORDS = 64
_SKETCHES = ("sketch_a", "sketch_b")

_MEMBERS_PER_ROSTER = 1_024


def spam_lookalikes(reviews: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the distinct review texts similar to confirmed spam, with the matching `label_id` and exact similarity.

    Only one match per text is needed, so each text is first compared with one representative per bucket, which
    handles a spam campaign of any size in linear time. Unmatched texts are then compared with the remaining
    members of small buckets, while oversized buckets are split by the next shared word.
    """
    distinct_texts = reviews.groupBy("review_text").agg(
        F.count("*").alias("review_count")
    )
    texts = _filter_by_min_words(
        distinct_texts.withColumns(
            {"text_id": monotonically_increasing_id(), "words": _distinct_words()}
        )
    )
    spam_texts = verdicts.filter("is_spam").withColumn("words", _distinct_words())
    spam = _filter_by_min_words(
        spam_texts.groupBy("words").agg(F.min("label_id").alias("label_id"))
    )
    frequencies = materialize(
        spam.select(explode("words").alias("word")).groupBy("word").count()
    )
    queries = _sort_words_by_frequency(texts, "text_id", frequencies)
    members = _sort_words_by_frequency(spam, "label_id", frequencies)

    match_dfs = []
    for prefix_length in count(1):
        members = _extend_prefixes(members, prefix_length)
        buckets = materialize(_build_buckets(members, prefix_length))
        match_dfs.append(
            materialize(
                _matches(_candidate_pairs(queries, buckets, prefix_length), texts, spam)
            )
        )
        queries = queries.join(match_dfs[-1], "text_id", "left_anti")
        small_buckets = buckets.filter((col("members") > 1) & ~col("is_crowded"))
        oversized_buckets = buckets.filter("is_crowded")
        match_dfs.append(
            _matches(
                _candidate_pairs(
                    queries,
                    materialize(_collect_bucket_members(members, small_buckets)),
                    prefix_length,
                ),
                texts,
                spam,
            )
        )
        if oversized_buckets.isEmpty():
            break
        queries = materialize(
            _join_candidate_buckets(
                queries, oversized_buckets, prefix_length, "left_semi"
            )
        )
        if queries.isEmpty():
            break
        members = materialize(
            lookup_join(
                members, oversized_buckets.select("bucket"), "bucket", "left_semi"
            )
        )

    matches_by_text = reduce(DataFrame.union, match_dfs).groupBy(
        "review_text", "review_count"
    )
    best_matches = matches_by_text.agg(
        F.max(struct("similarity", "label_id")).alias("best")
    )
    return best_matches.select(
        "review_text", "review_count", "best.label_id", "best.similarity"
    )


def _distinct_words() -> Column:
    return sort_array(array_distinct(ascii_words("review_text")))


def _filter_by_min_words(texts: DataFrame) -> DataFrame:
    return materialize(texts).filter(size("words") >= MIN_WORDS)


def _sort_words_by_frequency(
    texts: DataFrame, key: str, frequencies: DataFrame
) -> DataFrame:
    """Return each text's word hashes sorted by frequency in spam (`ahead`), `length`, sketches and an empty `prefix`."""
    words = lookup_join(
        texts.select(key, explode("words").alias("word")), frequencies, "word", "left"
    )
    sorted_hashes = sort_array(
        collect_list(struct("count", xxhash64("word").alias("word")))
    )["word"]
    per_text = words.groupBy(key).agg(
        sorted_hashes.alias("ahead"),
        F.count("*").alias("length"),
        *map(_parity_sketch, _SKETCHES),
    )
    return materialize(per_text).withColumn("prefix", lit(0))


def _parity_sketch(name: str) -> Column:
    """XOR one bit per `word` into a 64-bit sketch. Hamming distance is a lower bound on the number of differing words."""
    bit_index = pmod(F.hash(lit(name), "word"), lit(64))
    return bit_xor(call_function("shiftleft", lit(1).cast("bigint"), bit_index)).alias(
        name
    )


def _max_missing_words() -> Column:
    """Return the maximum number of a text's words that can be missing from a similar text."""
    max_ratio = 1 - MIN_SIMILARITY
    return floor(col("length") * max_ratio.numerator / max_ratio.denominator).cast(
        "int"
    )


def _extend_prefixes(prefixes: DataFrame, prefix_length: int) -> DataFrame:
    """Generate every prefix extension to `prefix_length` words, with a `bucket` per prefix, text length and remaining word count."""
    skipped = (col("length") - size("ahead") - (prefix_length - 1)).cast("int")
    next_words = posexplode(
        F.slice("ahead", 1, _max_missing_words() - skipped + 1)
    ).alias("skip", "word")
    updated_columns = {
        "prefix": xxhash64("prefix", "word"),
        "ahead": F.slice("ahead", col("skip") + 2, size("ahead")),
    }
    extended = (
        prefixes.select("*", next_words)
        .withColumns(updated_columns)
        .drop("skip", "word")
    )
    return extended.withColumn("bucket", xxhash64("prefix", "length", size("ahead")))


def _bucket_member() -> Column:
    return struct("label_id", *(col(name).alias(f"spam_{name}") for name in _SKETCHES))


def _build_buckets(members: DataFrame, prefix_length: int) -> DataFrame:
    """Group spam into buckets, each with a `members` count and a single representative in `roster`."""
    bucket_columns = {
        "spam_prefix": col("prefix"),
        "spam_length": col("length"),
        "spam_left": size("ahead"),
    }
    sketch_speedup = when(
        col("length") <= _MAX_SKETCHED_WORDS, _SKETCH_TESTS_PER_COMPARISON
    ).otherwise(1)
    capacity = (
        _COMPARISONS_PER_STEP
        * sketch_speedup
        * F.pow(_max_missing_words() + 1, prefix_length)
    )
    member_count = F.count("*")
    representative = array(F.min(_bucket_member())).alias("roster")
    grouped = members.withColumns(bucket_columns).groupBy("bucket", *bucket_columns)
    return grouped.agg(
        representative,
        member_count.alias("members"),
        (member_count > F.min(capacity)).alias("is_crowded"),
    )


def _collect_bucket_members(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Collect all members of each bucket, chunked across rows to keep each `roster` array small."""
    bucket_columns = "spam_prefix", "spam_length", "spam_left"
    member_structs = members.select("bucket", _bucket_member().alias("member"))
    joined = join_group_aggregates(
        member_structs,
        buckets.select("bucket", *bucket_columns, "members"),
        "bucket",
        size="members",
    )
    chunk_id = pmod(
        xxhash64("member.label_id"), ceil(col("members") / _MEMBERS_PER_ROSTER)
    ).alias("part")
    return joined.groupBy(*bucket_columns, chunk_id).agg(
        collect_list("member").alias("roster")
    )


def _join_candidate_buckets(
    queries: DataFrame, buckets: DataFrame, prefix_length: int, how: str = "inner"
) -> DataFrame:
    """Extend each query text's prefix by one word and join it with the spam buckets it could still match.

    The buckets are materialized, so AQE can split skewed prefixes. Salting would replicate most member arrays to every task.
    """
    may_match = _is_similar(
        prefix_length + least("left", "spam_left"), col("length") + col("spam_length")
    )
    query_prefixes = _extend_prefixes(queries, prefix_length).withColumn(
        "left", size("ahead")
    )
    return query_prefixes.join(
        buckets, (col("prefix") == col("spam_prefix")) & may_match, how
    )


def _candidate_pairs(
    queries: DataFrame, buckets: DataFrame, prefix_length: int
) -> DataFrame:
    """Pair each query text with the spam listed in its candidate buckets, pruning pairs by sketch Hamming distance."""
    joined = _join_candidate_buckets(queries, buckets, prefix_length).withColumn(
        "both", col("length") + col("spam_length")
    )
    max_ratio = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
    max_distance = floor(
        col("both") * max_ratio.numerator / max_ratio.denominator
    ).alias("allowance")
    pairs = joined.select("text_id", *_SKETCHES, max_distance, "roster").select(
        "*", inline("roster")
    )
    for name in _SKETCHES:
        pairs = pairs.filter(
            bit_count(col(name).bitwiseXOR(col(f"spam_{name}"))) <= col("allowance")
        )
    return pairs.select("text_id", "label_id")


def _is_similar(overlap: Column, total_length: Column) -> Column:
    """Check whether two texts with `overlap` shared words and `total_length` words combined meet `MIN_SIMILARITY`."""
    return (
        overlap * MIN_SIMILARITY.denominator
        >= (total_length - overlap) * MIN_SIMILARITY.numerator
    )


def _matches(candidates: DataFrame, texts: DataFrame, spam: DataFrame) -> DataFrame:
    """Return the candidate pairs that meet `MIN_SIMILARITY`, with their exact Jaccard `similarity`."""
    pairs = materialize(candidates.select("text_id", "label_id").distinct())
    with_spam = lookup_join(
        pairs, spam.select("label_id", col("words").alias("spam_words")), "label_id"
    )
    overlap = size(array_intersect("words", "spam_words"))
    total_length = size("words") + size("spam_words")
    similar_pairs = lookup_join(with_spam, texts, "text_id", like=pairs).filter(
        _is_similar(overlap, total_length)
    )
    similarity = (overlap / (total_length - overlap)).alias("similarity")
    return similar_pairs.select(
        "text_id", "review_text", "review_count", "label_id", similarity
    )
