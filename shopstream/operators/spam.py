"""Rule-based spam detection: a review is spam if its text is promotional or duplicates another review's.

Duplicates are only detected within the input DataFrame, so label reviews before filtering them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from shopstream.functions.clock import event_time
from shopstream.functions.fields import parse_item_id
from shopstream.functions.text import (
    ascii_lower,
    ascii_words,
    fingerprint,
    has_content,
    is_blank,
    normalized,
    word_bigrams,
)
from shopstream.operators.events import filter_non_null_ip
from shopstream.operators.joins import join_group_aggregates

SPAM, HAM = "spam", "ham"

# Text is promotional if it contains one of these phrases or an email address. A one-character lookbehind
# at each "@" finds the same addresses as matching the full local part, and is much faster.
SPAM_PHRASES = ("buy now", "click here", "free", "subscribe")
EMAIL_PATTERN = "@(?<=[A-Za-z0-9._-]@)[A-Za-z0-9-]+[.][A-Za-z]{2,}"


@dataclass(frozen=True)
class SpamRules:
    """Spam matching rules: `phrases` are case-insensitive substrings and `patterns` are Java regular expressions."""

    phrases: Sequence[str] = ()
    patterns: Sequence[str] = ()

    def hit(self) -> Column:
        """Return whether `review_text` is non-blank and matches any phrase or pattern."""
        lowercase_text = ascii_lower("review_text")
        matches = [lowercase_text.contains(phrase.lower()) for phrase in self.phrases]
        matches += [col("review_text").rlike(pattern) for pattern in self.patterns]
        return ~is_blank("review_text") & reduce(or_, matches, lit(False))


DEFAULT_SPAM_RULES = SpamRules(SPAM_PHRASES, [EMAIL_PATTERN])
RULES_BY_NAME = {
    **{phrase: SpamRules(phrases=[phrase]) for phrase in SPAM_PHRASES},
    "email": SpamRules(patterns=[EMAIL_PATTERN]),
}


def spam_label(is_spam: Column) -> Column:
    """Return `SPAM` when `is_spam` is true, otherwise `HAM`."""
    return when(is_spam, SPAM).otherwise(HAM)


def with_text_key(reviews: DataFrame) -> DataFrame:
    """Drop reviews with blank text and add `text_key`, a fingerprint for duplicate detection."""
    return reviews.filter(~is_blank("review_text")).withColumn(
        "text_key", fingerprint("review_text")
    )


def flag_duplicate_texts(reviews: DataFrame) -> DataFrame:
    """Add `is_copied`, which is true when the text is non-blank and also appears in another row."""
    keyed_reviews = reviews.withColumn(
        "text_key", when(~is_blank("review_text"), fingerprint("review_text"))
    )
    # Blank texts are kept with a null join key, which never matches but may be the most skewed key.
    duplicate_counts = _repeated_texts(keyed_reviews, min_copies=2)
    joined = join_group_aggregates(
        keyed_reviews, duplicate_counts, "text_key", size="copies", how="left"
    )
    return joined.select(*reviews.columns, isnotnull("copies").alias("is_copied"))


def flag_spam_reviews(
    reviews: DataFrame, rules: SpamRules = DEFAULT_SPAM_RULES
) -> DataFrame:
    """Add `has_content` and `is_spam`. Every occurrence of a duplicate text is spam, including the first.

    Rules are evaluated before the duplicate-detection join, so text is shuffled only if needed downstream.
    """
    flagged = reviews.withColumns(
        {"has_content": has_content(), "is_spam": rules.hit()}
    )
    return (
        flag_duplicate_texts(flagged)
        .withColumn("is_spam", col("is_spam") | col("is_copied"))
        .drop("is_copied")
    )


def label_reviews(
    reviews: DataFrame, rules: SpamRules = DEFAULT_SPAM_RULES
) -> DataFrame:
    """Add `spam_label` to every review, leaving the input columns unchanged."""
    return flag_spam_reviews(reviews, rules).select(
        *reviews.columns, spam_label(col("is_spam")).alias("spam_label")
    )


def campaigns(reviews: DataFrame, min_ips: int = 2) -> DataFrame:
    """Return counts and first and last posting times for texts posted by at least `min_ips` distinct IPs."""
    texts = with_text_key(reviews)
    duplicates = join_group_aggregates(
        texts,
        _repeated_texts(texts, min_ips),
        "text_key",
        size="copies",
        how="left_semi",
    )
    text_stats = duplicates.groupBy(normalized("review_text").alias("shared_text")).agg(
        count("*").alias("review_count"),
        count_distinct("ip").alias("ip_count"),
        count_distinct(parse_item_id()).alias("item_count"),
        F.min(event_time()).alias("first_posted"),
        F.max(event_time()).alias("last_posted"),
    )
    return text_stats.filter(col("ip_count") >= min_ips)


def spam_posters(
    reviews: DataFrame,
    blocked: DataFrame,
    rules: SpamRules = DEFAULT_SPAM_RULES,
    min_spam: int = 3,
) -> DataFrame:
    """Return unblocked IPs with at least `min_spam` spam reviews and a spam share above 50%."""
    flagged = filter_non_null_ip(flag_spam_reviews(reviews, rules))
    per_ip = flagged.groupBy("ip").agg(
        count("*").alias("review_count"), count_if("is_spam").alias("spam_count")
    )
    n_spam = col("spam_count")
    total = col("review_count")
    spammers = per_ip.filter((n_spam >= min_spam) & (2 * n_spam > total)).withColumn(
        "spam_share", n_spam / total
    )
    return spammers.join(blocked, "ip", "left_anti")


def rule_accuracy(
    verdicts: DataFrame, rules: Mapping[str, SpamRules] = RULES_BY_NAME
) -> DataFrame:
    """Compute precision and recall against moderator labels for each rule, the duplicate rule, and all combined."""
    rule_matches = array(*(rule.hit() for rule in rules.values()))
    labeled = flag_duplicate_texts(verdicts.withColumn("hits", rule_matches)).dropna(
        subset="is_spam"
    )
    predictions = {
        **{name: col("hits")[index] for index, name in enumerate(rules)},
        "copied": col("is_copied"),
        "any": col("is_copied") | array_contains("hits", True),
    }
    is_spam = col("is_spam")
    confusion_counts = [
        struct(
            lit(name).alias("rule_name"),
            count_if(is_spam & predicted_spam).alias("spam_hit"),
            count_if(~is_spam & predicted_spam).alias("ham_hit"),
            count_if(is_spam & ~predicted_spam).alias("spam_missed"),
        )
        for name, predicted_spam in predictions.items()
    ]
    per_rule = labeled.agg(array(*confusion_counts).alias("tallies")).select(
        inline("tallies")
    )
    true_positives = col("spam_hit")
    return per_rule.withColumns(
        {
            "rule_precision": try_divide(
                true_positives, true_positives + col("ham_hit")
            ),
            "rule_recall": try_divide(
                true_positives, true_positives + col("spam_missed")
            ),
        }
    )


def telling_phrases(
    verdicts: DataFrame, limit: int = 50, min_spam: int = 3
) -> DataFrame:
    """Return the bigrams with the highest smoothed spam-to-ham odds."""
    labeled = verdicts.dropna(subset=["is_spam", "review_text"])
    tokenized = labeled.select("is_spam", ascii_words("review_text").alias("words"))
    bigrams = tokenized.select(
        "is_spam", explode(array_distinct(word_bigrams("words"))).alias("phrase")
    )
    counts = bigrams.groupBy("phrase").agg(
        count_if("is_spam").alias("spam_count"),
        count_if(~col("is_spam")).alias("ham_count"),
    )
    odds = (col("spam_count") + 1) / (col("ham_count") + 1)
    frequent = counts.filter(col("spam_count") >= min_spam).withColumn(
        "spam_odds", odds
    )
    return frequent.orderBy(desc("spam_odds"), "phrase").limit(limit)


def _repeated_texts(keyed_reviews: DataFrame, min_copies: int) -> DataFrame:
    counts = keyed_reviews.groupBy("text_key").agg(count("*").alias("copies"))
    return counts.filter(col("copies") >= min_copies)
