"""Plans for detecting review spam and computing spam-filtered item ratings."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.jobs import curation, from_logs, statistics
from shopstream.operators import behaviour, lookalikes, networks, ratings, spam
from shopstream.operators.events import clean
from shopstream.plans import sql_parts as sql
from shopstream.plans.workspace import Workspace
from shopstream.sources.shop import Shop


def label_spam_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of all reviews labelled spam or ham by advertising phrases, email addresses and duplicate text."""
    workspace = Workspace(spark, data_dir)
    curation.label_spam(
        spark,
        workspace.location("item_reviews"),
        workspace.table("labelled_reviews"),
        workspace.path("labelled"),
    )
    return spark.table(workspace.table("labelled_reviews"))


LABEL_SPAM_REVIEWS_SQL = f"""
WITH {sql.REVIEWS}
SELECT {sql.REVIEW_COLUMNS}, arrival AS arrived_at, if(is_spam, 'spam', 'ham') AS spam_label FROM reviews
"""


def average_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean rating over non-spam reviews with a title and text from non-blocked IPs."""
    shop = Shop(spark, data_dir)
    return statistics.rate_items(
        spark, shop.location("item_reviews"), shop.location("blocked_ips")
    )


_AVERAGES = "SELECT item AS item_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM accepted GROUP BY item"
AVERAGE_ITEM_RATINGS_SQL = f"WITH {sql.REVIEWS}, {sql.ACCEPTED_RATINGS} {_AVERAGES}"


def item_ratings_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and filter raw review logs and compute average item ratings in a single run."""
    workspace = Workspace(spark, data_dir)
    logs_location = workspace.location("review_log_files")
    blocked_location = workspace.location("blocked_ips")
    return from_logs.build_item_ratings(
        spark, logs_location, blocked_location, output=workspace.path("run")
    )


ITEM_RATINGS_FROM_LOGS_SQL = (
    f"WITH {sql.LOGGED_REVIEWS}, {sql.ACCEPTED_RATINGS} {_AVERAGES}"
)


def best_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per category by Bayesian average, so a single high rating does not dominate."""
    shop = Shop(spark, data_dir)
    return ratings.best_rated(
        ratings.accepted_ratings(shop.reviews, shop.blocked), shop.items
    )


BEST_RATED_ITEMS_SQL = f"""
WITH {sql.REVIEWS}, {sql.ACCEPTED_RATINGS}, {sql.ITEMS}, rated AS (
    SELECT category, item AS item_id, title, count(*) AS rating_count, sum(rating) AS stars,
           sum(stars) OVER same_category / sum(rating_count) OVER same_category AS category_avg,
           (stars + 5 * category_avg) / (rating_count + 5) AS fair_rating
    FROM accepted JOIN items USING (item) GROUP BY 1, 2, 3 WINDOW same_category AS (PARTITION BY category))
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY fair_rating DESC, item_id))::INTEGER AS rating_rank,
       item_id, title, rating_count, stars / rating_count AS avg_rating, fair_rating
FROM rated QUALIFY rating_rank <= 10
"""


def item_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, review and spam counts and the mean rating per catalog item, including items with no activity."""
    shop = Shop(spark, data_dir)
    return ratings.scorecards(shop.items, shop.views, shop.reviews, shop.blocked)


ITEM_SCORECARD_SQL = f"""
WITH {sql.CLEAN_VIEWS}, {sql.REVIEWS}, {sql.ITEMS}, posted AS (SELECT * FROM reviews WHERE {sql.IS_CLEAN})
SELECT item AS item_id, category, (SELECT count(*) FROM clean WHERE clean.item = items.item) AS view_count,
       count(ip) AS review_count, count(*) FILTER (is_spam) AS spam_count,
       avg(rating) FILTER (NOT is_spam AND has_content) AS avg_rating
FROM items LEFT JOIN posted USING (item) GROUP BY item, category
"""


def review_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews included in the ratings and those excluded, by exclusion reason."""
    shop = Shop(spark, data_dir)
    return ratings.exclusion_funnel(shop.reviews, shop.blocked)


REVIEW_EXCLUSION_FUNNEL_SQL = f"""
WITH {sql.REVIEWS}, outcomes AS (
    SELECT CASE WHEN ip IS NULL THEN 'no_ip' WHEN ip IN (SELECT ip FROM blocked_ips) THEN 'blocked'
                WHEN is_spam THEN 'spam' WHEN NOT has_content THEN 'blank'
                WHEN item IS NULL THEN 'bad_item' WHEN rating IS NULL THEN 'bad_stars' ELSE 'rated' END AS outcome
    FROM reviews)
SELECT outcome, count(*) AS review_count, count(*) / (SELECT count(*) FROM item_reviews) AS review_share
FROM outcomes GROUP BY outcome
"""


def category_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of accepted ratings (0 to 9) within each category."""
    shop = Shop(spark, data_dir)
    return ratings.star_distribution(
        ratings.accepted_ratings(shop.reviews, shop.blocked), shop.items
    )


CATEGORY_STAR_DISTRIBUTION_SQL = f"""
WITH {sql.REVIEWS}, {sql.ACCEPTED_RATINGS}, {sql.ITEMS}
SELECT category, stars::INTEGER AS stars, count(*) FILTER (rating = stars) AS review_count,
       review_count / count(*) AS review_share
FROM (SELECT category, rating, unnest(range(10)) AS stars FROM accepted JOIN items USING (item)) GROUP BY 1, 2
"""


def rating_shift_from_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average ratings with and without spam for each item that has spam reviews."""
    return ratings.spam_effect(Shop(spark, data_dir).reviews)


RATING_SHIFT_FROM_SPAM_SQL = f"""
WITH {sql.REVIEWS}
SELECT item AS item_id, count(*) FILTER (is_spam) AS spam_count, count(*) FILTER (NOT is_spam) AS ham_count,
       avg(rating) AS avg_all, avg(rating) FILTER (is_spam) AS avg_spam, avg(rating) FILTER (NOT is_spam) AS avg_ham
FROM reviews WHERE has_content AND item IS NOT NULL AND rating IS NOT NULL GROUP BY item HAVING spam_count > 0
"""


def verified_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's average rating from reviewers with and without a prior view of the item."""
    shop = Shop(spark, data_dir)
    return ratings.verified_ratings(shop.reviews, shop.views, shop.blocked)


VERIFIED_ITEM_RATINGS_SQL = f"""
WITH {sql.VIEWS}, {sql.REVIEWS}, posted AS (
    SELECT item, rating,
           EXISTS (SELECT 1 FROM views v WHERE v.ip = r.ip AND v.item = r.item AND v.event_time <= r.event_time) AS seen
    FROM reviews r WHERE {sql.IS_CLEAN} AND item IS NOT NULL AND rating IS NOT NULL AND event_time IS NOT NULL)
SELECT item AS item_id, count(*) FILTER (seen) AS verified_count, avg(rating) FILTER (seen) AS verified_avg,
       count(*) FILTER (NOT seen) AS blind_count, avg(rating) FILTER (NOT seen) AS blind_avg
FROM posted GROUP BY item
"""


def review_bombing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which many IPs rated an item far above or below its average on other days."""
    return ratings.bombing_days(Shop(spark, data_dir).reviews)


REVIEW_BOMBING_DAYS_SQL = f"""
WITH {sql.REVIEWS}, daily AS (
    SELECT item, event_date, count(*) AS review_count, count(DISTINCT ip) AS ip_count, sum(rating) AS day_sum,
           (sum(count(*)) OVER (PARTITION BY item) - count(*))::BIGINT AS other_count,
           sum(sum(rating)) OVER (PARTITION BY item) - sum(rating) AS other_sum
    FROM reviews WHERE ip IS NOT NULL AND item IS NOT NULL AND rating IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2)
SELECT item AS item_id, event_date, review_count, ip_count, day_sum / review_count AS day_avg,
       other_count, other_sum / other_count AS other_avg
FROM daily
WHERE ip_count >= 5 AND other_count >= 5
  AND abs(day_sum * other_count - other_sum * review_count) >= 3 * review_count * other_count
"""


def trust_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item ratings, down-weighting IPs that consistently disagree with other raters."""
    shop = Shop(spark, data_dir)
    return ratings.trusted_ratings(clean(shop.reviews, shop.blocked))


_TRUST_STEPS = "".join(f""", scores_{step + 1} AS MATERIALIZED (
    SELECT item, sum(weight * vote) / sum(weight) AS score
    FROM votes JOIN (SELECT ip, 1 / (1 + avg((vote - score) ** 2)) AS weight
                     FROM votes JOIN scores_{step} USING (item) GROUP BY ip) USING (ip)
    GROUP BY item)""" for step in range(1, 10))
TRUST_WEIGHTED_RATINGS_SQL = f"""
WITH {sql.REVIEWS}, votes AS MATERIALIZED (
    SELECT ip, item, avg(rating) AS vote
    FROM reviews WHERE {sql.IS_CLEAN} AND item IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
), scores_1 AS (SELECT item, count(*) AS voter_count, avg(vote) AS score FROM votes GROUP BY item){_TRUST_STEPS}
SELECT item AS item_id, voter_count, scores_1.score AS plain_rating, scores_10.score AS trusted_rating
FROM scores_1 JOIN scores_10 USING (item)
"""


def last_view_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each review to its IP's prior views of the item, to identify reviews posted without a view."""
    shop = Shop(spark, data_dir)
    return behaviour.views_before_reviews(shop.reviews, shop.views)


LAST_VIEW_BEFORE_REVIEW_SQL = f"""
WITH {sql.TIMED_VIEWS}, {sql.REVIEWS}, seen AS (
    SELECT DISTINCT ip, item, event_time, count(*) OVER (PARTITION BY ip, item ORDER BY event_time) AS so_far
    FROM timed)
SELECT r.ip, r.item AS item_id, r.event_time AS review_time, coalesce(so_far, 0) AS prior_views,
       seen.event_time AS last_view_time
FROM reviews r ASOF LEFT JOIN seen ON r.ip = seen.ip AND r.item = seen.item AND r.event_time >= seen.event_time
WHERE r.ip IS NOT NULL AND r.item IS NOT NULL AND r.event_time IS NOT NULL
"""


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts posted from multiple IPs with review, IP and item counts, for campaign-level moderation."""
    return spam.campaigns(Shop(spark, data_dir).reviews)


COPIED_TEXT_CAMPAIGNS_SQL = f"""
WITH {sql.REVIEWS}
SELECT {sql.NORMALIZED_TEXT} AS shared_text, count(*) AS review_count, count(DISTINCT ip) AS ip_count,
       count(DISTINCT item) AS item_count, min(event_time) AS first_posted, max(event_time) AS last_posted
FROM reviews WHERE shared_text <> '' GROUP BY 1 HAVING ip_count >= 2
"""


def spam_poster_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blocked IPs that mostly post spam, which the view-rate rule does not detect."""
    shop = Shop(spark, data_dir)
    return spam.spam_posters(shop.reviews, shop.blocked)


SPAM_POSTER_IPS_SQL = f"""
WITH {sql.REVIEWS}
SELECT ip, count(*) AS review_count, count(*) FILTER (is_spam) AS spam_count, spam_count / review_count AS spam_share
FROM reviews WHERE {sql.IS_CLEAN} GROUP BY ip HAVING spam_count >= 3 AND 2 * spam_count > review_count
"""


def spam_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of IPs linked by posting the same review text."""
    shop = Shop(spark, data_dir)
    return networks.posting_rings(shop.reviews, shop.blocked)


def spam_lookalike_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review texts that are near-duplicates of moderator-confirmed spam."""
    shop = Shop(spark, data_dir)
    return lookalikes.spam_lookalikes(shop.reviews, shop.verdicts)


def spam_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each spam rule's precision and recall against moderator labels."""
    return spam.rule_accuracy(Shop(spark, data_dir).verdicts)


SPAM_RULE_ACCURACY_SQL = f"""
WITH judged AS (
    SELECT is_spam, [phrase FOR phrase IN ['buy now', 'click here', 'free', 'subscribe']
                     IF contains({sql.ASCII_LOWER_TEXT}, phrase)]
           || if(regexp_matches(review_text, {sql.EMAIL_PATTERN}), ['email'], [])
           || if({sql.NORMALIZED_TEXT} <> '' AND count(*) OVER (PARTITION BY {sql.NORMALIZED_TEXT}) > 1, ['copied'], []) AS rules
    FROM moderated_reviews
), hits AS (SELECT is_spam, unnest(rules || ['any']) AS rule_name FROM judged WHERE len(rules) > 0),
tallies AS (
    SELECT rule_name, count(*) FILTER (is_spam) AS spam_hit, count(*) FILTER (NOT is_spam) AS ham_hit,
           (SELECT count(*) FROM moderated_reviews WHERE is_spam) - spam_hit AS spam_missed
    FROM (SELECT unnest(['buy now', 'click here', 'free', 'subscribe', 'email', 'copied', 'any']) AS rule_name)
    LEFT JOIN hits USING (rule_name) GROUP BY rule_name)
SELECT *, spam_hit / nullif(spam_hit + ham_hit, 0) AS rule_precision,
       spam_hit / nullif(spam_hit + spam_missed, 0) AS rule_recall
FROM tallies
"""


def suggest_spam_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 bigrams with the highest spam-to-ham odds in moderated reviews."""
    return spam.telling_phrases(Shop(spark, data_dir).verdicts)


SUGGEST_SPAM_PHRASES_SQL = f"""
WITH worded AS (
    SELECT is_spam, regexp_extract_all({sql.ASCII_LOWER_TEXT}, '[a-z0-9]+') AS words FROM moderated_reviews
), phrases AS (
    SELECT is_spam, unnest(list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])) AS phrase
    FROM worded)
SELECT phrase, count(*) FILTER (is_spam) AS spam_count, count(*) FILTER (NOT is_spam) AS ham_count,
       (spam_count + 1) / (ham_count + 1) AS spam_odds
FROM phrases GROUP BY phrase HAVING spam_count >= 3 ORDER BY spam_odds DESC, phrase LIMIT 50
"""
