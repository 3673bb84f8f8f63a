"""Reference SQL (DuckDB dialect) stating what the ingest, judgement and
warehouse-check jobs return, over the input tables registered as views under
their names. Tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from channelhouse.plans.reports_sql import WAREHOUSE, _counter, _iso, _legacy, _time

_LINK = "'https://www.youtube.com/channel/'"

INGEST_CHANNEL_PAGES = f"""
SELECT it.id AS channel_id, harvested_at, it.snippet.title AS channel_name,
       {_counter('it.statistics.subscriberCount')} AS subscription_count,
       {_counter('it.statistics.viewCount')} AS channel_views,
       {_counter('it.statistics.videoCount')} AS total_videos,
       it.snippet.localized.description AS channel_description,
       it.contentDetails.relatedPlaylists.uploads AS playlist_id,
       it.snippet.thumbnails.high.url AS profile_picture,
       {_time('it.snippet.publishedAt')} AS joined_at,
       {_LINK} || it.id AS youtube_link
FROM (SELECT harvested_at, unnest(items) AS it FROM (SELECT DISTINCT * FROM channel_pages))"""

UPLOADS_PLAYLISTS = """
SELECT DISTINCT channel_id, harvested_at, items[1].contentDetails.relatedPlaylists.uploads
       AS playlist_id
FROM channel_pages WHERE len(items) > 0"""

INGEST_PLAYLIST_ITEMS = """
SELECT channel_id, harvested_at, request_id AS playlist_id, page_no,
       CAST(pos - 1 AS INTEGER) AS pos, it.contentDetails.videoId AS video_id
FROM (SELECT channel_id, harvested_at, request_id, page_no, unnest(items) AS it,
             generate_subscripts(items, 1) AS pos
      FROM (SELECT DISTINCT * FROM playlist_pages))"""

INGEST_VIDEO_PAGES = f"""
SELECT it.snippet.channelId AS channel_id, harvested_at, landed_at,
       it.snippet.channelTitle AS channel_name, it.id AS video_id, it.snippet.title AS title,
       coalesce(it.snippet.thumbnails.high.url, it.snippet.thumbnails.medium.url,
                it.snippet.thumbnails."default".url) AS thumbnail,
       it.snippet.description AS description,
       {_time('it.snippet.publishedAt')} AS published_date,
       it.contentDetails.duration AS duration,
       {_counter('it.statistics.viewCount')} AS views,
       {_counter('it.statistics.likeCount')} AS likes,
       {_counter('it.statistics.commentCount')} AS comments,
       {_counter('it.statistics.favoriteCount')} AS favorite_count,
       it.contentDetails.definition AS definition, it.contentDetails.caption AS caption_status
FROM (SELECT harvested_at, landed_at, unnest(items) AS it
      FROM (SELECT DISTINCT * FROM video_pages))"""

INGEST_COMMENT_THREADS = f"""
SELECT it.snippet.channelId AS channel_id, harvested_at,
       it.snippet.topLevelComment.id AS comment_id,
       it.snippet.topLevelComment.snippet.videoId AS video_id,
       it.snippet.topLevelComment.snippet.textOriginal AS comment_text,
       it.snippet.topLevelComment.snippet.authorDisplayName AS comment_author,
       {_time('it.snippet.topLevelComment.snippet.publishedAt')} AS comment_published_date
FROM (SELECT harvested_at, unnest(items) AS it
      FROM (SELECT DISTINCT * FROM thread_pages) WHERE error IS NULL)"""

_FAILED = ("NOT coalesce(error.code = 403 AND error.errors[1].reason = 'commentsDisabled', "
           "false)")

TRIAGE_COMMENT_ERRORS = f"""
WITH e AS (
  SELECT channel_id, harvested_at, request_id AS video_id, page_no, error.code AS code,
         error.errors[1].reason AS reason, {_FAILED} AS failed
  FROM thread_pages WHERE error IS NOT NULL
), g AS (
  SELECT channel_id, harvested_at, video_id, bool_or(failed) AS any_failed FROM e GROUP BY ALL
), pick AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.channel_id, e.harvested_at, e.video_id
                                 ORDER BY page_no, code NULLS FIRST, reason NULLS FIRST) AS n
  FROM e JOIN g USING (channel_id, harvested_at, video_id) WHERE e.failed = g.any_failed
)
SELECT channel_id, harvested_at, video_id, code, reason,
       CASE WHEN failed THEN 'failed' ELSE 'skipped' END AS outcome
FROM pick WHERE n = 1"""

_OUTCOMES = f"""
WITH h AS (
  SELECT channel_id, harvested_at,
         bool_or(coalesce(items[1].id IS NOT NULL
                          AND items[1].contentDetails.relatedPlaylists.uploads IS NOT NULL,
                          false)) AS ok
  FROM channel_pages GROUP BY ALL
), ce AS (
  SELECT channel_id, harvested_at, bool_or({_FAILED}) AS bad
  FROM thread_pages WHERE error IS NOT NULL GROUP BY ALL
), mf AS (
  SELECT channel_id, harvested_at,
         bool_or(it.id IS NULL OR it.statistics.viewCount IS NULL
                 OR coalesce(it.snippet.thumbnails.high.url, it.snippet.thumbnails.medium.url,
                             it.snippet.thumbnails."default".url) IS NULL) AS bad
  FROM (SELECT channel_id, harvested_at, unnest(items) AS it FROM video_pages) GROUP BY ALL
), nv AS (
  SELECT channel_id, harvested_at, sum(coalesce(len(items), 0)) AS n
  FROM (SELECT DISTINCT * FROM video_pages) GROUP BY ALL
), nc AS (
  SELECT channel_id, harvested_at, sum(coalesce(len(items), 0)) AS n
  FROM (SELECT DISTINCT * FROM thread_pages) GROUP BY ALL
), o AS (
  SELECT h.channel_id, h.harvested_at,
         CASE WHEN NOT h.ok THEN 'unknown_channel'
              WHEN coalesce(ce.bad, false) THEN 'comment_error'
              WHEN coalesce(mf.bad, false) THEN 'missing_field' END AS reason,
         CAST(coalesce(nv.n, 0) AS BIGINT) AS n_videos,
         CAST(coalesce(nc.n, 0) AS BIGINT) AS n_comments
  FROM h LEFT JOIN ce USING (channel_id, harvested_at) LEFT JOIN mf USING (channel_id, harvested_at)
  LEFT JOIN nv USING (channel_id, harvested_at) LEFT JOIN nc USING (channel_id, harvested_at)
)"""

HARVEST_OUTCOMES = _OUTCOMES + """
SELECT channel_id, harvested_at, reason IS NULL AS accepted, reason, n_videos, n_comments FROM o"""

LATEST_GOOD_HARVEST = _OUTCOMES + """
SELECT channel_id, max(harvested_at) FILTER (WHERE reason IS NULL) AS harvested_at,
       count(*) - 1 AS superseded
FROM o GROUP BY channel_id HAVING count(*) FILTER (WHERE reason IS NULL) > 0"""

SPLIT_KNOWN_CHANNELS = """
SELECT request_id, channel_id AS requested_id,
       channel_id IN (SELECT channel_id FROM channel_docs WHERE channel_id IS NOT NULL)
         AND channel_id IS NOT NULL AS known
FROM channel_requests WHERE action = 'add'"""

WAREHOUSE_CHANNELS = WAREHOUSE + """
SELECT * FROM ch"""

WAREHOUSE_VIDEOS = WAREHOUSE + """
SELECT * FROM vi"""

WAREHOUSE_COMMENTS = WAREHOUSE + """
SELECT * FROM co"""

REBUILD_WAREHOUSE = WAREHOUSE + """
SELECT 'channels' AS table_name, count(*) AS row_count FROM ch
UNION ALL SELECT 'videos', count(*) FROM vi
UNION ALL SELECT 'comments', count(*) FROM co"""

VIDEO_KEY_VIOLATIONS = WAREHOUSE + """
SELECT 'channels' AS table_name, channel_id AS key_value, count(*) AS occurrences
FROM ch GROUP BY channel_id HAVING count(*) > 1 OR channel_id IS NULL
UNION ALL
SELECT 'videos', video_id, count(*) FROM vi
GROUP BY video_id HAVING count(*) > 1 OR video_id IS NULL"""

ORPHAN_COMMENTS = WAREHOUSE + """
SELECT channel_id, comment_id, video_id, reason FROM (
  SELECT c.*,
         CASE WHEN nv AND nc THEN 'both' WHEN nv THEN 'no_video' WHEN nc THEN 'no_channel' END
           AS reason
  FROM (SELECT co.*,
               video_id IS NULL OR video_id NOT IN (SELECT video_id FROM vi
                                                    WHERE video_id IS NOT NULL) AS nv,
               channel_id IS NULL OR channel_id NOT IN (SELECT channel_id FROM ch
                                                        WHERE channel_id IS NOT NULL) AS nc
        FROM co) c)
WHERE reason IS NOT NULL"""

COMMENT_COUNTER_GAP = WAREHOUSE + """
SELECT v.video_id, v.channel_id, v.comments AS counter, coalesce(s.n, 0) AS stored,
       v.comments - coalesce(s.n, 0) AS gap
FROM vi v LEFT JOIN (SELECT video_id, count(*) AS n FROM co GROUP BY video_id) s
  ON v.video_id = s.video_id"""

CHANNEL_VIDEO_COUNT_GAP = WAREHOUSE + """
SELECT c.channel_id, c.channel_name, c.total_videos, coalesce(s.n, 0) AS stored_videos,
       c.total_videos - coalesce(s.n, 0) AS gap
FROM ch c LEFT JOIN (SELECT channel_id, count(*) AS n FROM vi GROUP BY channel_id) s
  ON c.channel_id = s.channel_id"""

CHANNEL_GROWTH = _OUTCOMES + f""", c AS (
  SELECT channel_id, harvested_at,
         max({_counter('items[1].statistics.subscriberCount')}) AS subscribers,
         max({_counter('items[1].statistics.viewCount')}) AS channel_views
  FROM channel_pages
  WHERE items[1].id IS NOT NULL AND items[1].contentDetails.relatedPlaylists.uploads IS NOT NULL
  GROUP BY ALL
)
SELECT channel_id, harvested_at, subscribers, channel_views,
       subscribers - lag(subscribers) OVER w AS subscribers_gained,
       channel_views - lag(channel_views) OVER w AS views_gained
FROM c JOIN (SELECT channel_id, harvested_at FROM o WHERE reason IS NULL)
  USING (channel_id, harvested_at)
WINDOW w AS (PARTITION BY channel_id ORDER BY harvested_at)"""

HARVEST_DOCUMENTS_ALL = _OUTCOMES + """, v AS (
  SELECT channel_id, harvested_at, count(DISTINCT it.id) AS n
  FROM (SELECT channel_id, harvested_at, unnest(items) AS it FROM video_pages) GROUP BY ALL
), c AS (
  SELECT channel_id, harvested_at, count(DISTINCT it.snippet.topLevelComment.id) AS n
  FROM (SELECT channel_id, harvested_at, unnest(items) AS it FROM thread_pages) GROUP BY ALL
)
SELECT channel_id, harvested_at, n_videos, coalesce(v.n, 0) AS distinct_videos, n_comments,
       coalesce(c.n, 0) AS distinct_comments,
       harvested_at = max(harvested_at) OVER (PARTITION BY channel_id) AS is_newest
FROM o LEFT JOIN v USING (channel_id, harvested_at) LEFT JOIN c USING (channel_id, harvested_at)
WHERE reason IS NULL"""

DELETE_KEEPING_COMMENTS = WAREHOUSE + """, names AS (
  SELECT DISTINCT channel_name FROM channel_requests
  WHERE action = 'delete' AND channel_name IS NOT NULL
), gc AS (SELECT * FROM ch WHERE channel_name IN (FROM names)),
gv AS (SELECT * FROM vi WHERE channel_name IN (FROM names)),
gone AS (
  SELECT channel_id, 1 AS c, 0 AS v, 0 AS m FROM gc
  UNION ALL SELECT channel_id, 0, 1, 0 FROM gv
  UNION ALL SELECT channel_id, 0, 0, 1 FROM co
  WHERE coalesce(channel_id IN (SELECT channel_id FROM gc WHERE channel_id IS NOT NULL), false)
     OR coalesce(video_id IN (SELECT video_id FROM gv WHERE video_id IS NOT NULL), false)
)
SELECT channel_id, CAST(sum(c) AS BIGINT) AS channels_removed, CAST(sum(v) AS BIGINT) AS videos_removed,
       CAST(sum(m) AS BIGINT) AS comments_left
FROM gone GROUP BY channel_id"""

_FAILED = """error IS NOT NULL AND NOT coalesce(
  error.code = 403 AND error.errors[1].reason = 'commentsDisabled', false)"""
_ANSWERS = " UNION ALL ".join(
    f"SELECT channel_id, harvested_at, '{kind}' AS kind, request_id, {_FAILED} AS failed FROM {table}"
    for kind, table in (("playlist", "playlist_pages"), ("video", "video_pages"), ("comments", "thread_pages")))

RESUME_HARVESTS = f"""
WITH listed AS (
  SELECT DISTINCT channel_id, harvested_at, it.contentDetails.videoId AS id
  FROM (SELECT channel_id, harvested_at, unnest(items) AS it FROM playlist_pages)
  WHERE (channel_id, harvested_at) IN (SELECT (channel_id, harvested_at) FROM channel_pages)
), needed AS (
  SELECT channel_id, harvested_at, 'playlist' AS kind, playlist_id AS requested_id FROM ({UPLOADS_PLAYLISTS})
  UNION ALL SELECT channel_id, harvested_at, unnest(['video', 'comments']), id FROM listed
), answers AS ({_ANSWERS})
SELECT n.channel_id, n.harvested_at, n.kind, n.requested_id,
       CASE WHEN count(a.kind) = 0 THEN 'not_sent' ELSE 'failed' END AS reason
FROM needed n LEFT JOIN answers a ON a.channel_id = n.channel_id AND a.harvested_at = n.harvested_at
  AND a.kind = n.kind AND a.request_id = n.requested_id
WHERE n.requested_id IS NOT NULL
GROUP BY ALL HAVING count(a.kind) = 0 OR bool_or(a.failed)"""

_TYPED = [("channels", "channel_details", "subscription_count", "subscription_count", _counter),
          ("channels", "channel_details", "channel_views", "channel_views", _counter),
          ("channels", "channel_details", "total_videos", "Total_Videos", _counter),
          ("channels", "channel_details", "joined_at", "joined_at", _time),
          ("videos", "videos_details", "published_date", "Published_Date", _time),
          ("videos", "videos_details", "views", "Views", _counter),
          ("videos", "videos_details", "likes", "Likes", _counter),
          ("videos", "videos_details", "comments", "Comments", _counter),
          ("videos", "videos_details", "favorite_count", "Favorite_Count", _counter),
          ("videos", "videos_details", "duration_seconds", "Duration", _iso),
          ("videos", "videos_details", "duration_seconds_legacy", "Duration", _legacy),
          ("comments", "comment_details", "comment_published_date", "Comment_Published_Date", _time)]

CONVERSION_LOSSES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(e.{field}) AS values_read,
       count(e.{field}) - count({typing(f"e.{field}")}) AS became_null
FROM (SELECT unnest({section}) AS e FROM channel_docs)"""
    for table, section, column, field, typing in _TYPED)
