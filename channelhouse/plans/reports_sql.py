"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is one statement over the input tables registered as views
under their names (``channel_docs``, ``lexicon``). Tests run them in DuckDB
and compare with the Spark jobs. The statements flatten the documents
themselves, so they check the flattening and typing too.
"""

from __future__ import annotations

_DIGITS = "'[0-9]+'"
_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z'"
_ISO = "'P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?'"
_LEGACY = "'^PT(?:([0-9]+)M)?(?:([0-9]+)S)?'"


def _counter(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DIGITS}) THEN TRY_CAST({x} AS BIGINT) END"


def _time(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_TIME}) "
            f"THEN TRY_CAST(rtrim({x}, 'Z') AS TIMESTAMP) END")


def _part(x: str, pattern: str, g: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({x}, {pattern}, {g}), '') AS BIGINT), 0)"


def _iso(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_ISO}) AND {x} NOT IN ('P', 'P0D') "
            f"AND NOT regexp_full_match({x}, 'P([0-9]+D)?T') "
            f"THEN {_part(x, _ISO, 1)} * 86400 + {_part(x, _ISO, 2)} * 3600 "
            f"+ {_part(x, _ISO, 3)} * 60 + {_part(x, _ISO, 4)} END")


def _legacy(x: str) -> str:
    return (f"CASE WHEN starts_with({x}, 'PT') "
            f"THEN {_part(x, _LEGACY, 1)} * 60 + {_part(x, _LEGACY, 2)} END")


def _label(x: str) -> str:
    return (f"CASE WHEN {x} >= 10000000 THEN CAST({x} // 1000000 AS VARCHAR) || 'M' "
            f"WHEN {x} >= 100000 THEN CAST({x} // 100000 AS VARCHAR) || 'L' "
            f"WHEN {x} >= 1000 THEN CAST({x} // 1000 AS VARCHAR) || 'K' "
            f"ELSE CAST({x} AS VARCHAR) END")


# The three warehouse tables, flattened from the documents.
WAREHOUSE = f"""
WITH ch AS (
  SELECT e.channel_id, e.channel_name,
         {_counter('e.subscription_count')} AS subscription_count,
         {_counter('e.channel_views')} AS channel_views,
         {_counter('e.Total_Videos')} AS total_videos,
         e.channel_description, e.playlist_id, e.profile_picture,
         {_time('e.joined_at')} AS joined_at, e.youtube_link
  FROM (SELECT unnest(channel_details) AS e FROM channel_docs)
), vi AS (
  SELECT e.Video_Id AS video_id, e.Channel_Name AS channel_name, e.Channel_Id AS channel_id,
         e.Title AS title, e.Thumbnail AS thumbnail, e.Description AS description,
         {_time('e.Published_Date')} AS published_date, e.Duration AS duration,
         {_counter('e.Views')} AS views, {_counter('e.Likes')} AS likes,
         {_counter('e.Comments')} AS comments, {_counter('e.Favorite_Count')} AS favorite_count,
         e.Definition AS definition, e.Caption_Status AS caption_status,
         {_iso('e.Duration')} AS duration_seconds,
         {_legacy('e.Duration')} AS duration_seconds_legacy
  FROM (SELECT unnest(videos_details) AS e FROM channel_docs)
), co AS (
  SELECT e.Channel_ID AS channel_id, e.Comment_ID AS comment_id, e.Video_ID AS video_id,
         e.Comment_Text AS comment_text, e.Comment_Author AS comment_author,
         {_time('e.Comment_Published_Date')} AS comment_published_date
  FROM (SELECT unnest(comment_details) AS e FROM channel_docs)
)"""

# Comments scored with the lexicon by a token join and neighbour windows.
SCORED = WAREHOUSE + r""", cr AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM co
), tok AS (
  SELECT rid, t.tok, t.pos,
         lower(rtrim(t.tok, '!')) AS word, ends_with(t.tok, '!') AS bang
  FROM (SELECT rid, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
        FROM (SELECT rid, regexp_extract_all(comment_text, '\p{L}+!?') AS toks
              FROM cr WHERE comment_text IS NOT NULL)) t
), lx AS (
  SELECT DISTINCT kind, word, weight FROM lexicon
), tw AS (
  SELECT tok.rid, tok.pos, tok.bang, p.weight AS pol, i.weight AS inten, n.weight AS neg
  FROM tok
  LEFT JOIN lx p ON p.kind = 'polarity' AND p.word = tok.word
  LEFT JOIN lx i ON i.kind = 'intensifier' AND i.word = tok.word
  LEFT JOIN lx n ON n.kind = 'negation' AND n.word = tok.word
), nb AS (
  SELECT *, lead(pol) OVER w AS next_pol, lag(inten) OVER w AS prev_inten,
         lag(neg) OVER w AS prev_neg, lag(neg, 2) OVER w AS prev2_neg
  FROM tw WINDOW w AS (PARTITION BY rid ORDER BY pos)
), hits AS (
  SELECT rid,
         pol * coalesce(prev_inten, 1)
             * coalesce(prev_neg, CASE WHEN prev_inten IS NOT NULL THEN prev2_neg END, 1)
             * CASE WHEN bang THEN 1.25 ELSE 1 END AS v
  FROM nb
  WHERE pol IS NOT NULL AND NOT (inten IS NOT NULL AND next_pol IS NOT NULL)
), agg AS (
  SELECT rid, sum(v) AS s, count(*) AS n FROM hits GROUP BY rid
), scored AS (
  SELECT cr.channel_id, cr.comment_id, cr.video_id, cr.comment_published_date,
         CASE WHEN cr.comment_text IS NOT NULL THEN
           CAST(greatest(-1, least(1, coalesce(agg.s / agg.n, 0))) AS DOUBLE) END AS polarity,
         CASE WHEN cr.comment_text IS NULL THEN NULL
              WHEN coalesce(agg.s, 0) > 0.05 * coalesce(agg.n, 0) THEN 'Positive'
              WHEN coalesce(agg.s, 0) < -0.05 * coalesce(agg.n, 0) THEN 'Negative'
              ELSE 'Neutral' END AS sentiment
  FROM cr LEFT JOIN agg USING (rid)
)"""

DURATION_SECONDS = WAREHOUSE + """
SELECT video_id, duration, duration_seconds, duration_seconds_legacy FROM vi"""

DURATION_MINUTES = WAREHOUSE + """
SELECT video_id, CASE WHEN duration = 'P0D' THEN 0.0 ELSE duration_seconds / 60.0 END
       AS duration_minutes FROM vi"""


def _cls(x: str) -> str:
    return (f"CASE WHEN {x} <= 60 THEN 'short' WHEN {x} > 120 THEN 'long' "
            f"WHEN {x} IS NOT NULL THEN 'mid' END")


LENGTH_CLASS = WAREHOUSE + f"""
SELECT video_id, duration_seconds, {_cls('duration_seconds')} AS length_class,
       {_cls('duration_seconds_legacy')} AS length_class_legacy FROM vi"""

PUBLISH_CALENDAR = WAREHOUSE + """
SELECT video_id, year(published_date) AS upload_year,
       CAST(date_trunc('month', published_date) AS DATE) AS upload_month,
       monthname(published_date) AS month_name, strftime(published_date, '%Y-%m') AS year_month,
       strftime(published_date, '%b %d, %Y') AS date_label,
       CAST(hour(published_date) AS INTEGER) AS hour, strftime(published_date, '%I %p') AS hour_label,
       dayname(published_date) AS weekday_name,
       CAST(isodow(published_date) - 1 AS INTEGER) AS weekday_no
FROM vi"""

COMPACT_COUNTS = WAREHOUSE + f"""
SELECT video_id, coalesce(views, 0) AS views, {_label('coalesce(views, 0)')} AS views_label,
       coalesce(likes, 0) AS likes, {_label('coalesce(likes, 0)')} AS likes_label,
       coalesce(comments, 0) AS comments, {_label('coalesce(comments, 0)')} AS comments_label
FROM vi"""

CHANNEL_PROFILE = WAREHOUSE + """
SELECT channel_id, channel_name, subscription_count, total_videos, channel_views,
       channel_description, profile_picture, youtube_link,
       strftime(joined_at + INTERVAL 330 MINUTE, '%b %d, %Y') AS joined_label
FROM ch"""

CHANNEL_VIDEOS = WAREHOUSE + """
SELECT video_id, channel_name, channel_id, title, thumbnail, description, published_date,
       duration, views, coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments,
       favorite_count, definition, caption_status, duration_seconds, duration_seconds_legacy
FROM vi"""

CHANNEL_COMMENTS = WAREHOUSE + """
SELECT * FROM co"""

DURATION_VS_VIEWS = WAREHOUSE + """
SELECT video_id, channel_id, title, channel_name,
       CASE WHEN duration = 'P0D' THEN 0.0 ELSE duration_seconds / 60.0 END AS duration_minutes,
       views
FROM vi"""

CHANNEL_DIRECTORY = WAREHOUSE + """
SELECT channel_id, channel_name, profile_picture FROM ch"""

CHANNEL_STATS = WAREHOUSE + f"""
SELECT channel_id, channel_name, subscription_count,
       {_label('subscription_count')} AS subscription_label, total_videos, channel_views
FROM ch"""

MONTHLY_UPLOADS = WAREHOUSE + """
SELECT channel_id, CAST(date_trunc('month', published_date) AS DATE) AS upload_month,
       count(*) AS video_count
FROM vi WHERE published_date IS NOT NULL GROUP BY ALL"""

MONTHLY_VIEWS = WAREHOUSE + """
SELECT channel_id, CAST(date_trunc('month', published_date) AS DATE) AS upload_month,
       CAST(sum(coalesce(views, 0)) AS BIGINT) AS total_views
FROM vi WHERE published_date IS NOT NULL GROUP BY ALL"""

VIEWS_BY_UPLOAD_HOUR = WAREHOUSE + """
SELECT channel_id, CAST(hour(published_date) AS INTEGER) AS hour,
       strftime(published_date, '%I %p') AS hour_label,
       CAST(sum(coalesce(views, 0)) AS BIGINT) AS views
FROM vi WHERE published_date IS NOT NULL GROUP BY ALL"""

VIEWS_BY_WEEKDAY = WAREHOUSE + """
SELECT channel_id, CAST(isodow(published_date) - 1 AS INTEGER) AS weekday_no,
       dayname(published_date) AS day_of_week,
       CAST(sum(coalesce(views, 0)) AS BIGINT) AS views
FROM vi WHERE published_date IS NOT NULL GROUP BY ALL"""

WEEKDAY_HOUR_VIEWS = WAREHOUSE + """
SELECT channel_id, CAST(isodow(published_date) - 1 AS INTEGER) AS weekday_no,
       CAST(hour(published_date) AS INTEGER) AS hour, count(*) AS video_count,
       CAST(sum(coalesce(views, 0)) AS BIGINT) AS views
FROM vi WHERE published_date IS NOT NULL GROUP BY ALL"""

UPLOAD_MONTHS = WAREHOUSE + """
SELECT DISTINCT channel_id, CAST(month(published_date) AS INTEGER) AS month_no,
       monthname(published_date) AS month_name
FROM vi WHERE published_date IS NOT NULL"""

UPLOAD_YEARS = WAREHOUSE + """
SELECT DISTINCT channel_id, year(published_date) AS upload_year
FROM vi WHERE published_date IS NOT NULL"""

LONG_VIDEO_YEARS = WAREHOUSE + """
, y AS (SELECT DISTINCT year(published_date) AS upload_year FROM vi
        WHERE published_date IS NOT NULL AND duration_seconds > 120)
SELECT upload_year, upload_year = (SELECT min(upload_year) FROM y) AS is_default FROM y"""

LONG_VIDEOS_IN_YEAR = WAREHOUSE + """
SELECT video_id, channel_name, title, thumbnail, year(published_date) AS upload_year
FROM vi WHERE duration_seconds > 120 AND year(published_date) = 2024"""

AVG_DURATION_BY_CHANNEL = WAREHOUSE + """
SELECT channel_name, CAST(round_even(avg(duration_seconds) / 60, 0) AS BIGINT) AS avg_minutes
FROM vi GROUP BY channel_name"""

SHORTS_WITH_CHANNEL = WAREHOUSE + """
SELECT v.video_id, v.channel_id, c.channel_name AS name, c.profile_picture AS picture,
       v.duration, v.published_date
FROM vi v JOIN ch c ON v.channel_id = c.channel_id WHERE v.duration_seconds <= 60"""

_SHORTS = WAREHOUSE + """
, sh AS (SELECT v.video_id, v.channel_id, c.channel_name AS name, c.profile_picture AS picture,
                v.published_date
         FROM vi v JOIN ch c ON v.channel_id = c.channel_id WHERE v.duration_seconds <= 60)"""

MONTHLY_SHORTS_BY_CHANNEL = _SHORTS + """
SELECT name, strftime(published_date, '%Y-%m') AS year_month, count(*) AS video_count
FROM sh GROUP BY ALL"""

SHORTS_TOTAL_BY_CHANNEL = _SHORTS + """
SELECT name, arg_min(picture, channel_id) AS picture, count(*) AS shorts_count
FROM sh GROUP BY name"""


def _per_channel(select: str, order: str, where: str = "TRUE", limit: str = "") -> str:
    cut = f"WHERE rank <= {limit}" if limit else ""
    return WAREHOUSE + f"""
SELECT * FROM (
  SELECT channel_id,
         CAST(row_number() OVER (PARTITION BY channel_id ORDER BY {order}, video_id) AS INTEGER)
           AS rank, {select}
  FROM vi WHERE {where}) {cut}"""


TOP_VIDEOS_BY_VIEWS = _per_channel(
    "video_id, title, coalesce(views, 0) AS views", "coalesce(views, 0) DESC", limit="10")
TOP_VIDEOS_BY_LIKES = _per_channel(
    "video_id, title, coalesce(likes, 0) AS likes", "coalesce(likes, 0) DESC", limit="10")
TOP_VIDEOS_BY_VIEWS_AND_LIKES = _per_channel(
    f"video_id, title, thumbnail, coalesce(views, 0) AS views, "
    f"{_label('coalesce(views, 0)')} AS views_label, coalesce(likes, 0) AS likes, "
    f"{_label('coalesce(likes, 0)')} AS likes_label",
    "coalesce(views, 0) DESC, coalesce(likes, 0) DESC", limit="10")
CHANNEL_SHORT_VIDEOS = _per_channel(
    f"video_id, coalesce(title, 'No Title') AS title, thumbnail, coalesce(views, 0) AS views, "
    f"{_label('coalesce(views, 0)')} AS views_label",
    "coalesce(views, 0) DESC", where="duration_seconds <= 60")
CHANNEL_LONG_VIDEOS = _per_channel(
    f"video_id, title, thumbnail, coalesce(views, 0) AS views, "
    f"{_label('coalesce(views, 0)')} AS views_label",
    "coalesce(views, 0) DESC", where="duration_seconds > 60")
LOW_VIEW_VIDEOS = _per_channel(
    f"video_id, title, thumbnail, views, {_label('views')} AS views_label, "
    f"coalesce(likes, 0) AS likes, {_label('coalesce(likes, 0)')} AS likes_label",
    "views, coalesce(likes, 0)", where="views < 500")
VIDEOS_IN_MONTH = _per_channel(
    f"video_id, title, thumbnail, coalesce(views, 0) AS views, "
    f"{_label('coalesce(views, 0)')} AS views_label, coalesce(likes, 0) AS likes, "
    f"{_label('coalesce(likes, 0)')} AS likes_label, coalesce(comments, 0) AS comments, "
    f"{_label('coalesce(comments, 0)')} AS comments_label, "
    f"strftime(published_date, '%b %d, %Y') AS date_label, duration",
    "duration_seconds DESC NULLS LAST",
    where="year(published_date) = 2025 AND month(published_date) = 5")


def _board(where: str, metric: str, n: int) -> str:
    return WAREHOUSE + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce({metric}, 0) DESC, video_id) AS INTEGER)
           AS rank, video_id, channel_name, title, thumbnail,
         coalesce({metric}, 0) AS value, {_label(f'coalesce({metric}, 0)')} AS value_label
  FROM vi WHERE {where}) WHERE rank <= {n}"""


TOP_LONG_BY_VIEWS = _board("duration_seconds > 120", "views", 20)
TOP_LONG_BY_LIKES = _board("duration_seconds > 120", "likes", 10)
TOP_LONG_BY_COMMENTS = _board("duration_seconds > 120", "comments", 20)
TOP_SHORTS_BY_VIEWS = _board("duration_seconds <= 60", "views", 20)
TOP_SHORTS_BY_LIKES = _board("duration_seconds <= 60", "likes", 20)
TOP_SHORTS_BY_COMMENTS = _board("duration_seconds <= 60", "comments", 20)

MOST_DISCUSSED_VIDEOS = WAREHOUSE + """
SELECT * FROM (
  SELECT channel_id,
         CAST(row_number() OVER (PARTITION BY channel_id
              ORDER BY cnt DESC, thumbnail NULLS FIRST, title NULLS FIRST) AS INTEGER) AS rank,
         thumbnail, title, cnt
  FROM (SELECT c.channel_id, v.thumbnail, v.title, count(c.comment_text) AS cnt
        FROM co c JOIN vi v ON c.video_id = v.video_id GROUP BY ALL))
WHERE rank <= 10"""

COMMENT_SENTIMENT = SCORED + """
SELECT channel_id, comment_id, video_id, polarity, sentiment FROM scored"""

SENTIMENT_DISTRIBUTION = SCORED + """
SELECT channel_id, sentiment, comment_count,
       comment_count / sum(comment_count) OVER (PARTITION BY channel_id) AS share
FROM (SELECT channel_id, sentiment, count(*) AS comment_count
      FROM scored WHERE sentiment IS NOT NULL GROUP BY channel_id, sentiment)"""

VIDEO_SENTIMENT_SUMMARY = SCORED + """
SELECT video_id, count(*) AS comment_count,
       count(*) FILTER (WHERE sentiment = 'Positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'Negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral,
       avg(polarity) AS mean_polarity
FROM scored WHERE video_id IS NOT NULL GROUP BY video_id"""

MONTHLY_SENTIMENT_BY_CHANNEL = SCORED + """
SELECT channel_id, CAST(date_trunc('month', comment_published_date) AS DATE) AS comment_month,
       count(*) FILTER (WHERE sentiment = 'Positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'Negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'Positive') / count(*) AS positive_share
FROM scored WHERE sentiment IS NOT NULL AND comment_published_date IS NOT NULL GROUP BY ALL"""

CHANNEL_SCORECARD = SCORED + f"""
, v AS (SELECT channel_id, count(*) AS n_videos,
               CAST(sum(coalesce(views, 0)) AS BIGINT) AS total_views,
               CAST(sum(coalesce(likes, 0)) AS BIGINT) AS total_likes,
               CAST(sum(coalesce(comments, 0)) AS BIGINT) AS total_comment_counter,
               count(*) FILTER (WHERE {_cls('duration_seconds')} = 'short') AS shorts,
               count(*) FILTER (WHERE {_cls('duration_seconds')} = 'mid') AS mids,
               count(*) FILTER (WHERE {_cls('duration_seconds')} = 'long') AS longs,
               count(*) FILTER (WHERE duration_seconds IS NULL) AS unknown_length,
               CAST(round_even(avg(duration_seconds) / 60, 0) AS BIGINT) AS avg_minutes
        FROM vi GROUP BY channel_id),
s AS (SELECT channel_id, count(*) AS stored_comments,
             count(*) FILTER (WHERE sentiment = 'Positive') AS positive,
             count(*) FILTER (WHERE sentiment = 'Negative') AS negative,
             count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral
      FROM scored GROUP BY channel_id)
SELECT ch.channel_id, ch.channel_name, coalesce(n_videos, 0) AS n_videos,
       coalesce(total_views, 0) AS total_views, coalesce(total_likes, 0) AS total_likes,
       coalesce(total_comment_counter, 0) AS total_comment_counter,
       coalesce(shorts, 0) AS shorts, coalesce(mids, 0) AS mids, coalesce(longs, 0) AS longs,
       coalesce(unknown_length, 0) AS unknown_length, avg_minutes,
       coalesce(stored_comments, 0) AS stored_comments, coalesce(positive, 0) AS positive,
       coalesce(negative, 0) AS negative, coalesce(neutral, 0) AS neutral
FROM ch LEFT JOIN v ON ch.channel_id = v.channel_id
LEFT JOIN s ON ch.channel_id = s.channel_id"""

APPROX_DISTINCT_COMMENTERS = WAREHOUSE + """
SELECT channel_id, CAST(count(DISTINCT comment_author) AS DOUBLE) AS distinct_authors
FROM co GROUP BY channel_id"""

APPROX_VIEW_PERCENTILES = WAREHOUSE + """
SELECT channel_id, count(*) AS n,
       quantile_disc(views, 0.5) AS p50, quantile_disc(views, 0.9) AS p90,
       quantile_disc(views, 0.99) AS p99
FROM vi WHERE views IS NOT NULL GROUP BY channel_id"""

ENGAGEMENT_BY_LENGTH = WAREHOUSE + """
SELECT channel_id, length_class, count(*) AS n_videos,
       sum(coalesce(likes, 0)) / nullif(sum(coalesce(views, 0)), 0) AS like_rate,
       sum(coalesce(comments, 0)) / nullif(sum(coalesce(views, 0)), 0) AS comment_rate
FROM (SELECT *, CASE WHEN duration_seconds <= 60 THEN 'short' WHEN duration_seconds > 120 THEN 'long'
                     WHEN duration_seconds IS NOT NULL THEN 'mid' END AS length_class FROM vi)
GROUP BY channel_id, length_class"""

BREAKOUT_VIDEOS = WAREHOUSE + """
SELECT *, views / nullif(typical_views, 0) AS times_typical
FROM (SELECT video_id, channel_id, published_date, coalesce(views, 0) AS views,
             median(coalesce(views, 0)) OVER (
               PARTITION BY channel_id ORDER BY published_date, video_id NULLS FIRST
               ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS typical_views
      FROM vi WHERE published_date IS NOT NULL)"""
