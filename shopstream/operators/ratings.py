"""Item ratings and the impact of spam and coordinated reviewers on them.

A rating is accepted if its review has a title, text, a valid item ID and a valid star value, is not spam,
and comes from an unblocked IP.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shopstream.functions.fields import (
    HIGHEST_STARS,
    LOWEST_STARS,
    is_rating,
    parse_item_id,
    parse_rating,
)
from shopstream.functions.text import has_content
from shopstream.operators.events import (
    clean,
    mark_blocked,
    with_event_date,
    filter_non_null_ip,
    with_parsed_item_id,
    with_event_time,
)
from shopstream.operators.graphs import ITERATIONS_PER_PLAN, BipartiteGraph
from shopstream.operators.items import trim_padding
from shopstream.operators.joins import join_group_aggregates, lookup_join
from shopstream.operators.ordering import top_n_per_group, with_share
from shopstream.operators.popularity import DEFAULT_TOP_N, views_per_item
from shopstream.operators.spam import (
    HAM,
    DEFAULT_SPAM_RULES,
    SpamRules,
    flag_spam_reviews,
    with_text_key,
)
from shopstream.scratch import materialize


def with_rating(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a valid item ID and rating, casting `item_id` and `stars` to numeric types."""
    return (
        with_parsed_item_id(reviews)
        .filter(is_rating("stars"))
        .withColumn("stars", col("stars").try_cast("int"))
    )


def candidate_ratings(
    reviews: DataFrame, rules: SpamRules = DEFAULT_SPAM_RULES
) -> DataFrame:
    """Return `text_key`, `ip`, `item_id` and `stars` per review with text, before duplicate and blocklist checks.

    `stars` is null if the review fails any other check.
    """
    is_eligible = (
        isnotnull("ip") & isnotnull(parse_item_id()) & has_content() & ~rules.hit()
    )
    stars = when(is_eligible, parse_rating()).alias("stars")
    return with_text_key(reviews).select(
        "text_key", "ip", parse_item_id().alias("item_id"), stars
    )


def accepted_ratings(
    reviews: DataFrame, blocked: DataFrame, rules: SpamRules = DEFAULT_SPAM_RULES
) -> DataFrame:
    """Return `item_id` and `stars` for every accepted rating.

    Only texts that occur once are accepted, so one aggregation both counts duplicates and extracts
    the rating. Review texts are read once and never shuffled.
    """
    candidates = mark_blocked(candidate_ratings(reviews, rules), blocked, like=reviews)
    stars = when(~col("is_blocked"), col("stars"))
    per_text = candidates.groupBy("text_key").agg(
        count("*").alias("copies"),
        F.max("item_id").alias("item_id"),
        F.max(stars).alias("stars"),
    )
    return per_text.filter((col("copies") == 1) & isnotnull("stars")).select(
        "item_id", "stars"
    )


def labelled_ratings(labelled: DataFrame) -> DataFrame:
    """Return the equivalent of `accepted_ratings` for reviews that are already labelled and cleaned."""
    return with_rating(
        labelled.filter((col("spam_label") == HAM) & has_content())
    ).select("item_id", "stars")


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Return `rating_count` and `avg_rating` per item."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("rating_count"), avg("stars").alias("avg_rating")
    )


def best_rated(
    ratings: DataFrame,
    items: DataFrame,
    limit: int = DEFAULT_TOP_N,
    prior_votes: int = 5,
) -> DataFrame:
    """Return the top items in each category by Bayesian average rating (`fair_rating`).

    Each item's mean is smoothed with `prior_votes` extra ratings at the category mean, so a single high
    rating does not outrank many good ones. Ties are broken by ascending item ID.
    """
    per_item = ratings.groupBy("item_id").agg(
        count("*").alias("rating_count"), F.sum("stars").alias("star_sum")
    )
    rated_items = materialize(
        per_item.join(
            trim_padding(items.select("item_id", "title", "category")), "item_id"
        )
    )
    category_stats = rated_items.groupBy("category").agg(
        count("*").alias("rated_items"),
        (F.sum("star_sum") / F.sum("rating_count")).alias("category_avg"),
    )
    star_sum = col("star_sum")
    rating_count = col("rating_count")
    scored = join_group_aggregates(
        rated_items, category_stats, "category", size="rated_items"
    ).select(
        "category",
        "item_id",
        "title",
        "rating_count",
        (star_sum / rating_count).alias("avg_rating"),
        (
            (star_sum + prior_votes * col("category_avg"))
            / (rating_count + prior_votes)
        ).alias("fair_rating"),
    )
    return top_n_per_group(
        scored, "category", limit, [desc("fair_rating"), "item_id"], "rating_rank"
    )


def star_distribution(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return the count and share of each star value per category with ratings, including zero counts."""
    categories = trim_padding(items.select("item_id", "category"))
    per_item = ratings.groupBy("item_id", "stars").count().join(categories, "item_id")
    bins = [
        struct(
            lit(stars).alias("stars"),
            F.sum(when(col("stars") == stars, col("count")).otherwise(0)).alias(
                "review_count"
            ),
        )
        for stars in range(LOWEST_STARS, HIGHEST_STARS + 1)
    ]
    per_category = per_item.groupBy("category").agg(
        array(*bins).alias("bars"), F.sum("count").alias("total")
    )
    histogram = per_category.select("category", inline("bars"), "total")
    return histogram.withColumn(
        "review_share", col("review_count") / col("total")
    ).drop("total")


def exclusion_funnel(
    reviews: DataFrame, blocked: DataFrame, rules: SpamRules = DEFAULT_SPAM_RULES
) -> DataFrame:
    """Return the count and share of reviews by outcome: the first failed check, or `rated` if all pass."""
    outcome = (
        when(isnull("ip"), "no_ip")
        .when(col("is_blocked"), "blocked")
        .when(col("is_spam"), "spam")
        .when(~col("has_content"), "blank")
        .when(isnull(parse_item_id()), "bad_item")
        .when(isnull(parse_rating()), "bad_stars")
        .otherwise("rated")
    )
    flagged = mark_blocked(flag_spam_reviews(reviews, rules), blocked, like=reviews)
    counts = flagged.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("review_count")
    )
    return with_share(counts, "review_count", "review_share")


def spam_effect(reviews: DataFrame, rules: SpamRules = DEFAULT_SPAM_RULES) -> DataFrame:
    """Return the overall, spam and non-spam mean ratings for each item with at least one spam rating."""
    rated = with_rating(flag_spam_reviews(reviews, rules).filter("has_content"))
    is_spam, stars = col("is_spam"), col("stars")
    per_item = rated.groupBy("item_id").agg(
        count_if(is_spam).alias("spam_count"),
        count_if(~is_spam).alias("ham_count"),
        avg(stars).alias("avg_all"),
        avg(when(is_spam, stars)).alias("avg_spam"),
        avg(when(~is_spam, stars)).alias("avg_ham"),
    )
    return per_item.filter(col("spam_count") > 0)


def verified_ratings(
    reviews: DataFrame, views: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Return each item's mean rating from unblocked IPs, split by whether the IP had already viewed the item.

    Review text is not used, so this also exposes campaigns whose wording evades the spam rules.
    """
    join_keys = ["ip", "item_id"]
    rated = with_rating(with_event_time(reviews))
    first_views = (
        with_parsed_item_id(with_event_time(filter_non_null_ip(views)))
        .groupBy(*join_keys)
        .agg(F.min("event_time").alias("first_view"))
    )
    joined = lookup_join(
        clean(rated, blocked), first_views, join_keys, "left", like=rated
    )
    is_verified = (col("first_view") <= col("event_time")).eqNullSafe(True)
    stars = col("stars")
    return joined.groupBy("item_id").agg(
        count_if(is_verified).alias("verified_count"),
        avg(when(is_verified, stars)).alias("verified_avg"),
        count_if(~is_verified).alias("blind_count"),
        avg(when(~is_verified, stars)).alias("blind_avg"),
    )


def scorecards(
    items: DataFrame,
    views: DataFrame,
    reviews: DataFrame,
    blocked: DataFrame,
    rules: SpamRules = DEFAULT_SPAM_RULES,
) -> DataFrame:
    """Return view, review and spam counts and the mean rating for every catalog item, using clean events only."""
    clean_reviews = with_parsed_item_id(
        clean(flag_spam_reviews(reviews, rules), blocked, like=reviews)
    )
    review_stats = clean_reviews.groupBy("item_id").agg(
        count("*").alias("review_count"),
        count_if("is_spam").alias("spam_count"),
        avg(when(~col("is_spam") & col("has_content"), parse_rating())).alias(
            "avg_rating"
        ),
    )
    return (
        trim_padding(items.select("item_id", "category"))
        .join(views_per_item(clean(views, blocked)), "item_id", "left")
        .join(review_stats, "item_id", "left")
        .fillna(0, ["view_count", "review_count", "spam_count"])
    )


def bombing_days(
    reviews: DataFrame, min_ips: int = 5, min_other: int = 5, min_shift: int = 3
) -> DataFrame:
    """Detect review bombing: days when many IPs rated an item at least `min_shift` stars off its mean on other days."""
    rated = with_rating(with_event_date(filter_non_null_ip(reviews)))
    daily = rated.groupBy("item_id", "event_date").agg(
        count("*").alias("review_count"),
        count_distinct("ip").alias("ip_count"),
        F.sum("stars").alias("day_stars"),
    )
    item_window = Window.partitionBy("item_id")
    daily_with_baseline = daily.withColumns(
        {
            "other_count": F.sum("review_count").over(item_window)
            - col("review_count"),
            "other_stars": F.sum("day_stars").over(item_window) - col("day_stars"),
        }
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(16,0)") * col(right).cast("decimal(16,0)")

    # Compare the means by cross-multiplying to avoid floating-point errors exactly at the threshold.
    scaled = F.abs(
        multiply_as_decimal("day_stars", "other_count")
        - multiply_as_decimal("other_stars", "review_count")
    )
    is_bombed = (
        (col("ip_count") >= min_ips)
        & (col("other_count") >= max(min_other, 1))
        & (scaled >= multiply_as_decimal("review_count", "other_count") * min_shift)
    )
    return daily_with_baseline.filter(is_bombed).select(
        "item_id",
        "event_date",
        "review_count",
        "ip_count",
        (col("day_stars") / col("review_count")).alias("day_avg"),
        "other_count",
        (col("other_stars") / col("other_count")).alias("other_avg"),
    )


def trusted_ratings(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute item ratings from clean reviews, down-weighting IPs that disagree with other reviewers.

    Each IP has one vote per item, the mean of its ratings. Each iteration sets an item's score to the
    weighted mean of its votes, then sets an IP's weight to 1 / (1 + its mean squared error against the scores).
    """
    votes = (
        with_rating(reviews).groupBy("ip", "item_id").agg(avg("stars").alias("vote"))
    )
    graph = BipartiteGraph(votes, "ip", "item_id")
    vote, weight = col("vote"), col("weight")
    item_aggs = [
        count("*").alias("voter_count"),
        avg(vote).alias("plain_rating"),
        (F.sum(weight * vote) / F.sum(weight)).alias("trusted_rating"),
    ]
    updated_weight = (1 / (1 + avg(F.pow(vote - col("trusted_rating"), 2)))).alias(
        "weight"
    )

    scores = (
        graph.edges.withColumn("weight", lit(1.0)).groupBy("item_id").agg(*item_aggs)
    )
    for iteration in range(1, iterations):
        if iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        weights = (
            graph.carry(scores.select("item_id", "trusted_rating"), "item_id")
            .groupBy("ip")
            .agg(updated_weight)
        )
        scores = graph.carry(weights, "ip").groupBy("item_id").agg(*item_aggs)
    return scores
