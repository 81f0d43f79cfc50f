"""Common table expressions shared by the plans' DuckDB queries. Timestamps are timezone-naive UTC."""

EPOCH_PATTERN = "'[0-9]{1,10}([.][0-9]{1,6})?'"
ITEM_ID_PATTERN = "'[0-9]{1,18}'"
EMAIL_PATTERN = "'[A-Za-z0-9._-]+@[A-Za-z0-9-]+[.][A-Za-z]{2,}'"
IS_IPV4 = """(regexp_full_match(ip, '(0|[1-9][0-9]{0,2})([.](0|[1-9][0-9]{0,2})){3}')
    AND list_max(TRY_CAST(string_split(ip, '.') AS INTEGER[])) <= 255)"""
IS_ON_TIME = "event_time BETWEEN arrival - INTERVAL 24 HOUR AND arrival"
IS_CLEAN = "ip IS NOT NULL AND ip NOT IN (SELECT ip FROM blocked_ips)"
ASCII_LOWER_TEXT = (
    "translate(review_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
NORMALIZED_TEXT = "lower(trim(review_text, ' '))"

VIEW_COLUMNS = "item_id, date_timestamp, device_type, ip"
REVIEW_COLUMNS = f"{VIEW_COLUMNS}, review_title, review_text, stars"


def _typed_events_sql(events_relation: str) -> str:
    return f"""
    SELECT *,
           CASE WHEN regexp_full_match(item_id, {ITEM_ID_PATTERN}) THEN TRY_CAST(item_id AS BIGINT) END AS item,
           CASE WHEN regexp_full_match(date_timestamp, {EPOCH_PATTERN})
                THEN make_timestamp((TRY_CAST(date_timestamp AS DECIMAL(28, 6)) * 1000000)::BIGINT) END AS event_time,
           date_trunc('second', event_time) AS second_start,
           event_time::DATE AS event_date,
           make_timestamp(epoch_us(arrived_at)) AS arrival
    FROM {events_relation}"""


def _flagged_reviews_sql(reviews_relation: str) -> str:
    return f"""
    SELECT *,
           CASE WHEN regexp_full_match(stars, '[0-9]') THEN TRY_CAST(stars AS INTEGER) END AS rating,
           coalesce(trim(review_title, ' ') <> '' AND trim(review_text, ' ') <> '', false) AS has_content,
           coalesce(regexp_matches(review_text, {EMAIL_PATTERN})
                    OR regexp_matches({ASCII_LOWER_TEXT}, 'buy now|click here|free|subscribe')
                    OR ({NORMALIZED_TEXT} <> '' AND count(*) OVER (PARTITION BY {NORMALIZED_TEXT}) > 1), false) AS is_spam
    FROM ({_typed_events_sql(reviews_relation)})"""


def _parsed_logs_sql(files_table: str, columns: str) -> str:
    indexed_columns = enumerate(columns.split(", "), 1)
    fields = ", ".join(
        f"nullif(string_split(line, chr(9))[{position}], '') AS {name}"
        for position, name in indexed_columns
    )
    return f"""(
    SELECT {fields}, arrived_at
    FROM (SELECT arrived_at, unnest(string_split(file_text, chr(10))[2:]) AS line FROM {files_table})
    WHERE trim(line, ' ' || chr(9)) <> '')"""


VIEWS = f"views AS ({_typed_events_sql('item_views')})"
TIMED_VIEWS = f"{VIEWS}, timed AS (SELECT * FROM views WHERE ip IS NOT NULL AND event_time IS NOT NULL)"
VIEWS_PER_SECOND = f"{TIMED_VIEWS}, seconds AS (SELECT ip, second_start, count(*) AS view_count FROM timed GROUP BY ALL)"
CLEAN_VIEWS = f"{VIEWS}, clean AS (SELECT * FROM views WHERE {IS_CLEAN})"
LOGGED_VIEWS = (
    f"views AS ({_typed_events_sql(_parsed_logs_sql('view_log_files', VIEW_COLUMNS))})"
)

REVIEWS = f"reviews AS ({_flagged_reviews_sql('item_reviews')})"
LOGGED_REVIEWS = f"reviews AS ({_flagged_reviews_sql(_parsed_logs_sql('review_log_files', REVIEW_COLUMNS))})"
ACCEPTED_RATINGS = f"""accepted AS (
    SELECT item, rating FROM reviews
    WHERE {IS_CLEAN} AND NOT is_spam AND has_content AND item IS NOT NULL AND rating IS NOT NULL)"""

BOTH_SOURCES = f"""{VIEWS}, {REVIEWS}, sources AS (
    SELECT 'views' AS source, * FROM views UNION ALL BY NAME SELECT 'reviews' AS source, * FROM reviews)"""

ITEMS = """items AS (
    SELECT item_id AS item, rtrim(title, ' ') AS title, description, rtrim(category, ' ') AS category
    FROM item_catalog)"""


def _json_string_sql(key: str) -> str:
    return f"CASE WHEN json_type(body, '$.{key}') = 'VARCHAR' THEN body ->> '$.{key}' END AS {key}"


MESSAGES = f"""messages AS (
    SELECT message_id, body IS NOT NULL AS is_readable,
           {", ".join(map(_json_string_sql, ("item_id", "ts", "device_type", "ip")))},
           CASE WHEN regexp_full_match(item_id, {ITEM_ID_PATTERN}) THEN TRY_CAST(item_id AS BIGINT) END AS item
    FROM (SELECT DISTINCT message_id,
                 CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END AS body
          FROM view_messages))"""
