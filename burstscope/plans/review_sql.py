"""SQL statements of the review study's stages, for DuckDB over the input tables.

Each constant states what one stage or query returns, independently of the Spark
code, over views named ``reviews``, ``watchlist`` and ``keywords``. The tests run
them in DuckDB and compare with the DataFrame results.
"""

# English rows per game.
CENSUS_CTE = """
census AS (
  SELECT game, count(*)::BIGINT AS review_count FROM reviews WHERE language = 'english' GROUP BY game
)"""

# Top 500 English games (ties by name) plus every watchlist name.
COHORT_CTE = CENSUS_CTE + """,
top_games AS (
  SELECT game FROM census WHERE game IS NOT NULL ORDER BY review_count DESC, game ASC LIMIT 500
),
cohort AS (SELECT game FROM top_games UNION SELECT game FROM watchlist)"""

# English reviews of the cohort, all 24 columns.
COHORT_ROWS_CTE = COHORT_CTE + """,
cohort_rows AS (
  SELECT r.* FROM reviews r WHERE r.language = 'english' AND r.game IN (SELECT game FROM cohort)
)"""

# Earliest-created row per id, null ids as one group.
DEDUP_CTE = COHORT_ROWS_CTE + """,
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY recommendationid
      ORDER BY timestamp_created ASC NULLS LAST, timestamp_updated ASC NULLS LAST,
               votes_up ASC NULLS LAST, review ASC NULLS LAST,
               -- rows tied on the keys: the smallest by the columns in table order, nulls first
               appid ASC NULLS FIRST, game ASC NULLS FIRST, author_steamid ASC NULLS FIRST,
               author_num_games_owned ASC NULLS FIRST, author_num_reviews ASC NULLS FIRST,
               author_playtime_forever ASC NULLS FIRST, author_playtime_last_two_weeks ASC NULLS FIRST,
               author_playtime_at_review ASC NULLS FIRST, author_last_played ASC NULLS FIRST,
               language ASC NULLS FIRST, voted_up ASC NULLS FIRST, votes_funny ASC NULLS FIRST,
               weighted_vote_score ASC NULLS FIRST, comment_count ASC NULLS FIRST,
               steam_purchase ASC NULLS FIRST, received_for_free ASC NULLS FIRST,
               written_during_early_access ASC NULLS FIRST, hidden_in_steam_china ASC NULLS FIRST,
               steam_china_location ASC NULLS FIRST) AS rn
    FROM cohort_rows) WHERE rn = 1
)"""

# Deduplicated rows whose text is not blank (only Unicode space separators).
KEPT_CTE = DEDUP_CTE + r""",
kept AS (
  SELECT * FROM deduped WHERE review IS NOT NULL AND NOT regexp_full_match(review, '[\p{Zs}]*')
)"""

# The clean table without z-scores.
CLEAN_BASE_CTE = KEPT_CTE + """,
clean_base AS (
  SELECT recommendationid, appid, game, author_steamid, author_num_games_owned, author_num_reviews,
         author_playtime_forever, author_playtime_last_two_weeks, author_playtime_at_review,
         to_timestamp(author_last_played) AS author_last_played_at, language, review,
         to_timestamp(timestamp_created) AS created_at, to_timestamp(timestamp_updated) AS updated_at,
         voted_up, votes_up, votes_funny, weighted_vote_score, comment_count, steam_purchase,
         received_for_free, written_during_early_access, hidden_in_steam_china,
         DATE '1970-01-01' + CAST(floor(timestamp_created / 86400) AS INTEGER) AS _day
  FROM kept
)"""

# Daily volume and negative count per game, with scores and labels.
LABELED_DAYS_CTE = CLEAN_BASE_CTE + """,
daily AS (
  SELECT game, _day AS day, count(*)::BIGINT AS n, count(*) FILTER (WHERE voted_up = 0)::BIGINT AS n_neg
  FROM clean_base GROUP BY game, _day
),
baselines AS (
  SELECT game, count(*)::BIGINT AS n_days, avg(n::DOUBLE) AS mean_n, stddev_samp(n::DOUBLE) AS sd_n,
         avg(n_neg::DOUBLE / n) AS mean_neg_rate
  FROM daily WHERE game IS NOT NULL GROUP BY game
),
scored AS (
  SELECT d.game, d.day, d.n, d.n_neg,
         CASE WHEN b.sd_n IS NULL OR b.sd_n = 0 THEN NULL ELSE (d.n - b.mean_n) / b.sd_n END AS z,
         d.n_neg::DOUBLE / d.n - b.mean_neg_rate AS neg_gap
  FROM daily d JOIN baselines b ON d.game = b.game
),
labeled AS (
  SELECT game, day, n, z, neg_gap,
         CASE WHEN z > 3 AND neg_gap > 0.20 THEN 1 ELSE 0 END::INTEGER AS label
  FROM scored
)"""

LABEL_REVIEWS_CTE = LABELED_DAYS_CTE + """,
labeled_reviews AS (
  SELECT c.recommendationid, c.review, l.label, c.game, l.day, l.z, l.neg_gap
  FROM clean_base c JOIN labeled l ON c.game = l.game AND c._day = l.day
)"""

# Games with most English rows / most rows in a table.
ROW_COUNT_CHECK_SQL = """
SELECT count(*)::BIGINT AS n_rows, count(*) < 50000000 AS below_expected FROM reviews
"""

GAME_REVIEW_COUNTS_SQL = """
SELECT game, count(*)::BIGINT AS n FROM reviews GROUP BY game ORDER BY n DESC, game ASC NULLS LAST
"""

GAME_CENSUS_SQL = "WITH " + CENSUS_CTE + """
SELECT game, review_count FROM census ORDER BY review_count DESC, game ASC NULLS LAST
"""

NEGATIVE_COUNT_FOR_GAME_SQL = """
WITH top AS (
  SELECT game FROM reviews WHERE game IS NOT NULL GROUP BY game ORDER BY count(*) DESC, game ASC LIMIT 1
)
SELECT r.game, count(*)::BIGINT AS n_neg FROM reviews r JOIN top t ON r.game = t.game
WHERE r.voted_up = 0 GROUP BY r.game
"""

KEYWORD_GAME_SEARCH_SQL = "WITH " + CENSUS_CTE + """,
matches AS (
  SELECT k.keyword, c.game, c.review_count FROM keywords k JOIN census c
    ON c.game IS NOT NULL AND contains(lower(c.game), k.keyword)
)
SELECT keyword, game, review_count FROM matches
UNION ALL
SELECT keyword, NULL, NULL FROM keywords WHERE keyword NOT IN (SELECT keyword FROM matches)
"""

SELECT_COHORT_SQL = "WITH " + COHORT_CTE + """
SELECT c.game,
       c.game IN (SELECT game FROM top_games) AS in_top,
       c.game IN (SELECT game FROM watchlist) AS on_watchlist,
       n.review_count
FROM cohort c LEFT JOIN census n ON c.game = n.game
"""

COHORT_EXPORT_SQL = "WITH " + COHORT_ROWS_CTE + """
SELECT * FROM cohort_rows
"""

WATCHLIST_REVIEW_COUNTS_SQL = "WITH " + COHORT_ROWS_CTE + """
SELECT game, count(*)::BIGINT AS n FROM cohort_rows WHERE game IN (SELECT game FROM watchlist)
GROUP BY game ORDER BY n DESC, game ASC
"""

MISSING_WATCHLIST_GAMES_SQL = "WITH " + CENSUS_CTE + """
SELECT DISTINCT game FROM watchlist WHERE game NOT IN (SELECT game FROM census WHERE game IS NOT NULL)
"""

PARTITIONED_GAME_ROUNDTRIP_SQL = "WITH " + COHORT_ROWS_CTE + """
SELECT * REPLACE (CASE WHEN game = '' THEN NULL ELSE game END AS game) FROM cohort_rows
"""

REVIEW_STORE_LAYOUTS_SQL = "WITH " + COHORT_ROWS_CTE + """,
top AS (SELECT game FROM cohort_rows WHERE game IS NOT NULL GROUP BY game ORDER BY count(*) DESC, game ASC LIMIT 1),
neg AS (
  SELECT r.game, count(*)::BIGINT AS n_neg FROM cohort_rows r JOIN top t ON r.game = t.game
  WHERE r.voted_up = 0 GROUP BY r.game
)
SELECT l.layout, neg.game, neg.n_neg FROM neg, (VALUES ('table'), ('clustered'), ('partitioned')) l(layout)
"""

DEDUP_EARLIEST_REVIEWS_SQL = "WITH " + DEDUP_CTE + """
SELECT * FROM deduped
"""

QUALITY_AUDIT_SQL = "WITH " + KEPT_CTE + r""",
audit AS (
  SELECT count(*)::BIGINT AS rows_before,
         (count(*) - count(DISTINCT recommendationid))::BIGINT AS duplicate_ids,
         count(*) FILTER (WHERE review IS NULL OR regexp_full_match(review, '[\p{Zs}]*'))::BIGINT AS blank_texts,
         count(*) FILTER (WHERE review IS NULL)::BIGINT AS null_texts
  FROM cohort_rows
)
SELECT a.*, (SELECT count(*) FROM kept)::BIGINT AS rows_after,
       (a.rows_before - (SELECT count(*) FROM kept))::BIGINT AS rows_removed
FROM audit a
"""

CLEAN_COLUMN_MOMENTS_SQL = "WITH " + KEPT_CTE + """
SELECT 'author_playtime_forever' AS "column", avg(author_playtime_forever::DOUBLE) AS mean, stddev_samp(author_playtime_forever::DOUBLE) AS stddev FROM kept
UNION ALL SELECT 'author_num_reviews', avg(author_num_reviews::DOUBLE), stddev_samp(author_num_reviews::DOUBLE) FROM kept
UNION ALL SELECT 'weighted_vote_score', avg(weighted_vote_score), stddev_samp(weighted_vote_score) FROM kept
UNION ALL SELECT 'votes_up', avg(votes_up::DOUBLE), stddev_samp(votes_up::DOUBLE) FROM kept
UNION ALL SELECT 'votes_funny', avg(votes_funny::DOUBLE), stddev_samp(votes_funny::DOUBLE) FROM kept
"""

CLEAN_REVIEWS_SQL = "WITH " + CLEAN_BASE_CTE + """,
s AS (
  SELECT avg(author_playtime_forever::DOUBLE) m1, stddev_samp(author_playtime_forever::DOUBLE) s1,
         avg(author_num_reviews::DOUBLE) m2, stddev_samp(author_num_reviews::DOUBLE) s2,
         avg(weighted_vote_score) m3, stddev_samp(weighted_vote_score) s3,
         avg(votes_up::DOUBLE) m4, stddev_samp(votes_up::DOUBLE) s4,
         avg(votes_funny::DOUBLE) m5, stddev_samp(votes_funny::DOUBLE) s5
  FROM clean_base
)
SELECT c.* EXCLUDE (_day),
       (author_playtime_forever - m1) / NULLIF(s1, 0) AS playtime_forever_norm,
       (author_num_reviews - m2) / NULLIF(s2, 0) AS num_reviews_norm,
       (weighted_vote_score - m3) / NULLIF(s3, 0) AS weighted_score_norm,
       (votes_up - m4) / NULLIF(s4, 0) AS votes_up_norm,
       (votes_funny - m5) / NULLIF(s5, 0) AS votes_funny_norm
FROM clean_base c, s
"""

DISTINCT_GAMES_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT DISTINCT game FROM clean_base ORDER BY game
"""

DATASET_OVERVIEW_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT count(*)::BIGINT AS n_reviews, count(DISTINCT game)::BIGINT AS n_games,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM clean_base
"""

VOTE_POLARITY_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT count(*) FILTER (WHERE voted_up = 1)::BIGINT AS n_up, count(*) FILTER (WHERE voted_up = 0)::BIGINT AS n_down,
       round(avg(voted_up::DOUBLE) * 100, 2) AS pct_up
FROM clean_base
"""

TEXT_USAGE_STATS_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT round(avg(length(review)::DOUBLE), 1) AS mean_length,
       round(median(length(review)::DOUBLE), 1) AS median_length,
       round(avg(author_playtime_at_review / 60.0), 1) AS mean_hours,
       round(median(author_playtime_at_review / 60.0), 1) AS median_hours
FROM clean_base
"""

MONTHLY_FOCUS_SERIES_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT game, date_trunc('month', _day)::DATE AS month, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE voted_up = 0)::BIGINT AS n_neg
FROM clean_base WHERE game IN (SELECT game FROM watchlist WHERE focus)
GROUP BY game, month ORDER BY game, month
"""

FEATURE_CORRELATIONS_SQL = "WITH " + CLEAN_BASE_CTE + """,
p AS (
  SELECT regr_sxy(voted_up, author_playtime_at_review) a_xy, regr_sxx(voted_up, author_playtime_at_review) a_xx, regr_syy(voted_up, author_playtime_at_review) a_yy,
         regr_sxy(votes_up, length(review)) b_xy, regr_sxx(votes_up, length(review)) b_xx, regr_syy(votes_up, length(review)) b_yy,
         regr_sxy(votes_up, weighted_vote_score) c_xy, regr_sxx(votes_up, weighted_vote_score) c_xx, regr_syy(votes_up, weighted_vote_score) c_yy,
         regr_sxy(voted_up, author_num_reviews) d_xy, regr_sxx(voted_up, author_num_reviews) d_xx, regr_syy(voted_up, author_num_reviews) d_yy
  FROM clean_base
)
SELECT round(CASE WHEN a_xx * a_yy > 0 THEN a_xy / sqrt(a_xx * a_yy) END, 3) AS playtime_vs_vote,
       round(CASE WHEN b_xx * b_yy > 0 THEN b_xy / sqrt(b_xx * b_yy) END, 3) AS length_vs_helpful,
       round(CASE WHEN c_xx * c_yy > 0 THEN c_xy / sqrt(c_xx * c_yy) END, 3) AS score_vs_helpful,
       round(CASE WHEN d_xx * d_yy > 0 THEN d_xy / sqrt(d_xx * d_yy) END, 3) AS author_reviews_vs_vote
FROM p
"""

TOP_GAMES_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT row_number() OVER (ORDER BY n DESC, game ASC)::INTEGER AS rank, game, n FROM (
  SELECT game, count(*)::BIGINT AS n FROM clean_base WHERE game IS NOT NULL GROUP BY game
  ORDER BY n DESC, game ASC LIMIT 20)
"""

DAILY_GAME_SERIES_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT game, day, n, n_neg FROM daily
"""

GAME_DAILY_BASELINES_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT game, n_days, mean_n, sd_n, mean_neg_rate FROM baselines
"""

SCORED_DAYS_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT game, day, n, n_neg, z, neg_gap FROM scored
"""

LABELED_DAYS_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT game, day, n, z, neg_gap, label FROM labeled
"""

DAY_LABEL_SUMMARY_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT count(*)::BIGINT AS total_days, count(*) FILTER (WHERE z > 3)::BIGINT AS spike_days,
       count(*) FILTER (WHERE label = 1)::BIGINT AS episode_days
FROM labeled
"""

RANK_SPIKE_DAYS_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT s.game, s.day, s.n, s.n_neg::DOUBLE / s.n AS neg_rate, b.mean_neg_rate, s.neg_gap, s.z
FROM scored s JOIN baselines b ON s.game = b.game WHERE s.z > 3
ORDER BY s.neg_gap DESC, s.game, s.day
"""

FOCUS_SPIKE_DAYS_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT game, day, n, n_neg, z FROM scored
WHERE z > 3 AND game IN (SELECT game FROM watchlist WHERE focus)
ORDER BY game, day
"""

GAME_KPIS_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT game, count(*)::BIGINT AS total_reviews,
       coalesce(count(*) FILTER (WHERE voted_up = 0)::DOUBLE / count(*), 0) AS pooled_neg_rate
FROM clean_base GROUP BY game
"""

GAMES_WITH_EPISODES_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT game, count(*)::BIGINT AS episode_days, min(day) AS first_day, max(day) AS last_day,
       sum(n)::BIGINT AS class1_rows, max(z) AS max_z
FROM labeled WHERE label = 1 GROUP BY game
"""

WATCHLIST_EPISODE_DAYS_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT l.game, l.day, w.focus, l.n, s.n_neg::DOUBLE / s.n AS neg_rate, l.z, l.neg_gap
FROM labeled l JOIN scored s ON l.game = s.game AND l.day IS NOT DISTINCT FROM s.day
JOIN watchlist w ON l.game = w.game
WHERE l.label = 1 ORDER BY l.game, l.day
"""

LABEL_REVIEWS_SQL = "WITH " + LABEL_REVIEWS_CTE + """
SELECT * FROM labeled_reviews
"""

GAME_DASHBOARD_SQL = "WITH " + CLEAN_BASE_CTE + """,
top AS (SELECT game FROM clean_base WHERE game IS NOT NULL GROUP BY game ORDER BY count(*) DESC, game ASC LIMIT 1),
d AS (
  SELECT _day AS day, count(*)::BIGINT AS n, count(*) FILTER (WHERE voted_up = 0)::BIGINT AS n_neg
  FROM clean_base WHERE game = (SELECT game FROM top) GROUP BY _day
),
s AS (SELECT count(*) AS k, avg(n::DOUBLE) AS m, stddev_samp(n::DOUBLE) AS sd FROM d)
SELECT day, n, n_neg,
       CASE WHEN k >= 6 AND sd > 0 THEN (n - m) / sd END AS z,
       coalesce(CASE WHEN k >= 6 AND sd > 0 THEN (n - m) / sd END > 3, false) AS is_spike
FROM d, s
"""

# Class counts of the balanced set: every class-1 row and min(5 x class-1, class-0) class-0 rows.
LABELED_CLASS_DISTRIBUTION_SQL = "WITH " + LABEL_REVIEWS_CTE + """,
c AS (SELECT count(*) FILTER (WHERE label = 1) AS c1, count(*) FILTER (WHERE label = 0) AS c0 FROM labeled_reviews),
k AS (
  SELECT 1 AS label, c1 AS n FROM c WHERE c1 > 0
  UNION ALL SELECT 0, least(5 * c1, c0) FROM c WHERE c1 > 0 AND least(5 * c1, c0) > 0
)
SELECT label::INTEGER AS label, n::BIGINT AS n, n::DOUBLE / sum(n) OVER () AS share FROM k
"""

# Each stage of the staged run and the rows it stores.
STAGED_BATCH_RUN_SQL = "WITH " + LABEL_REVIEWS_CTE + """,
c AS (SELECT count(*) FILTER (WHERE label = 1) AS c1, count(*) FILTER (WHERE label = 0) AS c0 FROM labeled_reviews)
SELECT 'game_census' AS stage, (SELECT count(*) FROM census)::BIGINT AS rows_written
UNION ALL SELECT 'cohort_export', (SELECT count(*) FROM cohort_rows)::BIGINT
UNION ALL SELECT 'review_store_layouts', (SELECT count(*) FROM cohort_rows)::BIGINT
UNION ALL SELECT 'clean_reviews', (SELECT count(*) FROM clean_base)::BIGINT
UNION ALL SELECT 'build_training_labels', (SELECT CASE WHEN c1 > 0 THEN c1 + least(5 * c1, c0) ELSE 0 END FROM c)::BIGINT
"""

STREAM_CLEAN_REVIEWS_SQL = "WITH " + CLEAN_BASE_CTE + """
SELECT * EXCLUDE (_day) FROM clean_base
"""

# Tokens: runs of 2+ letters, digits or underscores of the lower-cased text, stop words removed.
_STOP_LIST = "[" + ", ".join("'" + w + "'" for w in sorted(set(__import__(
    "burstscope.functions.text", fromlist=["ENGLISH_STOP_WORDS"]).ENGLISH_STOP_WORDS))) + "]"

TOKENS_PART = r""",
tokens AS (
  SELECT recommendationid,
         list_filter(regexp_extract_all(lower(review), '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(""" + _STOP_LIST + """, t)) AS tokens
  FROM clean_base
),
counts AS (
  SELECT recommendationid, term, count(*)::BIGINT AS tf FROM (SELECT recommendationid, unnest(tokens) AS term FROM tokens)
  GROUP BY recommendationid, term
),
vocab AS (
  SELECT term, row_number() OVER (ORDER BY total_count DESC, term ASC)::INTEGER AS rank, total_count, doc_freq FROM (
    SELECT term, sum(tf)::BIGINT AS total_count, count(*)::BIGINT AS doc_freq FROM counts GROUP BY term
    ORDER BY total_count DESC, term ASC LIMIT 20000)
)"""

TOKENS_CTE = CLEAN_BASE_CTE + TOKENS_PART

REVIEW_TOKENS_SQL = "WITH " + TOKENS_CTE + """
SELECT recommendationid, tokens FROM tokens
"""

TEXT_VOCABULARY_SQL = "WITH " + TOKENS_CTE + """
SELECT term, rank, total_count, doc_freq FROM vocab
"""

TFIDF_WEIGHTS_SQL = "WITH " + TOKENS_CTE + """,
raw AS (
  SELECT c.recommendationid, c.term,
         c.tf * (ln((1 + (SELECT count(*) FROM tokens)) / (1.0 + v.doc_freq)) + 1) AS w
  FROM counts c JOIN vocab v ON c.term = v.term
)
SELECT recommendationid, term, w / sqrt(sum(w * w) OVER (PARTITION BY recommendationid)) AS weight FROM raw
"""

# Mean TF-IDF weight of each vocabulary term over episode-day reviews and over the other labeled reviews.
EPISODE_TERMS_SQL = "WITH " + LABEL_REVIEWS_CTE + TOKENS_PART + """,
weights AS (
  SELECT c.recommendationid, c.term,
         c.tf * (ln((1 + (SELECT count(*) FROM tokens)) / (1.0 + v.doc_freq)) + 1) AS w
  FROM counts c JOIN vocab v ON c.term = v.term
),
normed AS (
  SELECT recommendationid, term, w / sqrt(sum(w * w) OVER (PARTITION BY recommendationid)) AS weight FROM weights
),
sizes AS (
  SELECT count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0 FROM labeled_reviews
),
sums AS (
  SELECT n.term, sum(n.weight) FILTER (WHERE l.label = 1) AS s1, sum(n.weight) FILTER (WHERE l.label = 0) AS s0
  FROM normed n JOIN labeled_reviews l ON n.recommendationid IS NOT DISTINCT FROM l.recommendationid
  GROUP BY n.term
),
means AS (
  SELECT v.term,
         CASE WHEN n1 > 0 THEN coalesce(s1, 0) / n1 END AS mean_episode,
         CASE WHEN n0 > 0 THEN coalesce(s0, 0) / n0 END AS mean_other
  FROM vocab v LEFT JOIN sums ON v.term = sums.term, sizes
)
SELECT term, mean_episode, mean_other, mean_episode - mean_other AS difference,
       row_number() OVER (ORDER BY mean_episode - mean_other DESC NULLS LAST, term ASC)::INTEGER AS rank
FROM means
"""

# Alerts of a stream whose reviews arrive as one file: every episode day, raised by batch 0.
STREAM_EPISODE_ALERTS_SQL = "WITH " + LABELED_DAYS_CTE + """
SELECT game, day, n, z, neg_gap, 0::BIGINT AS batch FROM labeled WHERE label = 1
"""


# Runs of consecutive episode days, compared with the 30 dates on either side.
EPISODE_RECOVERY_SQL = "WITH " + LABELED_DAYS_CTE + """,
runs AS (
  SELECT game, day, day - CAST(row_number() OVER (PARTITION BY game ORDER BY day) AS INTEGER) AS run
  FROM labeled WHERE label = 1 AND day IS NOT NULL
),
spans AS (SELECT game, min(day) AS first_day, max(day) AS last_day FROM runs GROUP BY game, run),
sums AS (
  SELECT s.game, s.first_day, s.last_day,
         sum(n) FILTER (WHERE day BETWEEN first_day AND last_day) AS n, sum(n_neg) FILTER (WHERE day BETWEEN first_day AND last_day) AS neg,
         coalesce(sum(n) FILTER (WHERE day < first_day), 0) AS nb, sum(n_neg) FILTER (WHERE day < first_day) AS negb,
         coalesce(sum(n) FILTER (WHERE day > last_day), 0) AS na, sum(n_neg) FILTER (WHERE day > last_day) AS nega
  FROM spans s JOIN daily d ON d.game = s.game AND d.day BETWEEN s.first_day - 30 AND s.last_day + 30
  GROUP BY s.game, s.first_day, s.last_day
)
SELECT game, first_day, last_day, n::BIGINT AS n, neg::DOUBLE / n AS neg_rate,
       nb::BIGINT AS n_before, negb::DOUBLE / nullif(nb, 0) AS neg_rate_before,
       na::BIGINT AS n_after, nega::DOUBLE / nullif(na, 0) AS neg_rate_after
FROM sums
"""

# 120 hours around each episode day.
EPISODE_HOURLY_PROFILE_SQL = "WITH " + LABELED_DAYS_CTE + """,
hours AS (
  SELECT l.game, l.day AS episode_day, o.hour_offset, epoch(l.day::TIMESTAMP) + 3600 * o.hour_offset AS start
  FROM labeled l, (SELECT unnest(range(-48, 72)) AS hour_offset) o WHERE l.label = 1 AND l.day IS NOT NULL
)
SELECT h.game, h.episode_day, h.hour_offset::INTEGER AS hour_offset, count(k.game)::BIGINT AS n,
       count(*) FILTER (WHERE k.voted_up = 0)::BIGINT AS n_neg,
       (count(*) FILTER (WHERE k.voted_up = 0))::DOUBLE / nullif(count(k.game), 0) AS neg_rate
FROM hours h LEFT JOIN kept k ON k.game = h.game AND k.timestamp_created >= h.start AND k.timestamp_created < h.start + 3600
GROUP BY h.game, h.episode_day, h.hour_offset
"""

# Twenty pairs of labeling thresholds.
LABEL_THRESHOLD_SWEEP_SQL = "WITH " + LABELED_DAYS_CTE + """,
pairs AS (
  SELECT z_min::DOUBLE AS z_min, gap_min::DOUBLE AS gap_min
  FROM (SELECT unnest([2, 2.5, 3, 4, 5]) AS z_min), (SELECT unnest([0.1, 0.2, 0.3, 0.4]) AS gap_min)
),
marked AS (
  SELECT p.*, s.game, s.day, s.n, coalesce(round(z, 9) > z_min, false) AS spike,
         coalesce(round(z, 9) > z_min AND round(neg_gap, 9) > gap_min, false) AS episode
  FROM pairs p LEFT JOIN scored s ON true
)
SELECT z_min, gap_min, count(*) FILTER (WHERE spike)::BIGINT AS spike_days, count(*) FILTER (WHERE episode)::BIGINT AS episode_days,
       count(DISTINCT game) FILTER (WHERE episode)::BIGINT AS games,
       coalesce(sum(n) FILTER (WHERE episode AND day IS NOT NULL), 0)::BIGINT AS class1_rows,
       coalesce(sum(n) FILTER (WHERE NOT episode AND day IS NOT NULL), 0)::BIGINT AS class0_rows
FROM marked GROUP BY z_min, gap_min
"""

# Negative votes of one author in episodes of several games.
REPEAT_EPISODE_AUTHORS_SQL = "WITH " + LABELED_DAYS_CTE + """,
votes AS (
  SELECT c.author_steamid, c.game, c._day, c.voted_up, l.label IS NOT NULL AS inside
  FROM clean_base c LEFT JOIN (SELECT * FROM labeled WHERE label = 1) l ON c.game = l.game AND c._day = l.day
  WHERE c.author_steamid IS NOT NULL
)
SELECT author_steamid, count(DISTINCT game) FILTER (WHERE inside AND voted_up = 0)::BIGINT AS games,
       count(*) FILTER (WHERE inside AND voted_up = 0)::BIGINT AS episode_votes,
       min(_day) FILTER (WHERE inside AND voted_up = 0) AS first_day, max(_day) FILTER (WHERE inside AND voted_up = 0) AS last_day,
       count(*) FILTER (WHERE NOT inside)::BIGINT AS other_reviews,
       (count(*) FILTER (WHERE NOT inside AND voted_up = 0))::DOUBLE / nullif(count(*) FILTER (WHERE NOT inside), 0) AS other_neg_rate
FROM votes GROUP BY author_steamid HAVING count(DISTINCT game) FILTER (WHERE inside AND voted_up = 0) >= 2
"""
