"""SQL statements of the queries that look back at episodes, for DuckDB over the input tables.

They build on the stages in ``review_sql`` and state each result independently of the Spark code.
"""

from burstscope.plans.review_sql import KEPT_CTE, LABEL_REVIEWS_CTE, LABELED_DAYS_CTE, TOKENS_PART

# The first moment of each day at which the episode rule fires on the past alone.
EARLY_WARNING_BACKTEST_SQL = "WITH " + LABELED_DAYS_CTE + """,
past AS (
  SELECT game, day, count(*) OVER w AS days, avg(n::DOUBLE) OVER w AS mean_n, stddev_samp(n::DOUBLE) OVER w AS sd_n,
         avg(n_neg::DOUBLE / n) OVER w AS usual
  FROM daily WHERE game IS NOT NULL AND day IS NOT NULL
  WINDOW w AS (PARTITION BY game ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
moments AS (
  SELECT game, _day AS day, created_at, count(*) OVER w AS seen, count(*) FILTER (WHERE voted_up = 0) OVER w AS seen_neg
  FROM clean_base WHERE game IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY game, _day ORDER BY created_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
alarms AS (
  SELECT m.game, m.day, min(created_at) AS alarm_at, min(seen) AS n_at_alarm
  FROM moments m JOIN past p ON m.game = p.game AND m.day = p.day
  WHERE p.days >= 10 AND sd_n > 0 AND round((seen - mean_n) / sd_n, 9) > 3 AND round(seen_neg::DOUBLE / seen - usual, 9) > 0.20
  GROUP BY m.game, m.day
)
SELECT l.game, l.day, a.alarm_at, a.n_at_alarm::BIGINT AS n_at_alarm, l.n, l.label
FROM labeled l LEFT JOIN alarms a ON l.game = a.game AND l.day = a.day
WHERE l.day IS NOT NULL AND (l.label = 1 OR a.alarm_at IS NOT NULL)
"""

# Every language cleaned by itself: the stages up to the kept reviews, without the choice of English.
_KEPT_BY_LANGUAGE_CTE = KEPT_CTE.replace(
    "WHERE r.language = 'english' AND r.game IN", "WHERE r.language IS NOT NULL AND r.game IN"
).replace("PARTITION BY recommendationid", "PARTITION BY language, recommendationid")

LANGUAGE_EPISODE_DAYS_SQL = "WITH " + _KEPT_BY_LANGUAGE_CTE + """,
daily AS (
  SELECT game, language, DATE '1970-01-01' + CAST(floor(timestamp_created / 86400) AS INTEGER) AS day,
         count(*)::BIGINT AS n, count(*) FILTER (WHERE voted_up = 0) AS n_neg
  FROM kept GROUP BY ALL
),
scored AS (
  SELECT *, CASE WHEN stddev_samp(n::DOUBLE) OVER w > 0 THEN (n - avg(n::DOUBLE) OVER w) / stddev_samp(n::DOUBLE) OVER w END AS z,
         n_neg::DOUBLE / n - avg(n_neg::DOUBLE / n) OVER w AS neg_gap
  FROM daily WINDOW w AS (PARTITION BY game, language)
),
labeled AS (SELECT *, CASE WHEN z > 3 AND neg_gap > 0.20 THEN 1 ELSE 0 END AS label FROM scored WHERE day IS NOT NULL)
SELECT l.game, l.language, l.day, l.n, l.z, l.neg_gap,
       (SELECT e.label FROM labeled e WHERE e.game = l.game AND e.day = l.day AND e.language = 'english')::INTEGER AS english_label,
       (SELECT count(*) FROM labeled o WHERE o.game = l.game AND o.day = l.day AND o.label = 1)::BIGINT AS languages
FROM labeled l WHERE l.label = 1
"""

# Weighting each month by its reviews is the same as letting every review vote for its own month.
SLOW_DECLINE_TRENDS_SQL = "WITH " + LABEL_REVIEWS_CTE + """,
votes AS (
  SELECT l.game, l.label, year(c._day) * 12 + month(c._day) AS month, CASE WHEN c.voted_up = 0 THEN 1.0 ELSE 0.0 END AS negative
  FROM clean_base c JOIN labeled l ON c.game = l.game AND c._day = l.day
)
SELECT game, count(DISTINCT month) FILTER (WHERE label = 0)::BIGINT AS months, count(*) FILTER (WHERE label = 0)::BIGINT AS n,
       CASE WHEN count(DISTINCT month) FILTER (WHERE label = 0) > 1
            THEN round(12 * regr_slope(negative, month) FILTER (WHERE label = 0), 9) END AS trend,
       CASE WHEN count(DISTINCT month) > 1 THEN round(12 * regr_slope(negative, month), 9) END AS trend_with_episodes
FROM votes GROUP BY game
"""

EPISODE_FREE_RATINGS_SQL = "WITH " + LABELED_DAYS_CTE + """,
votes AS (
  SELECT c.game, c.voted_up = 1 AS favourable, l.label IS NULL AS outside
  FROM clean_base c LEFT JOIN (SELECT * FROM labeled WHERE label = 1) l ON c.game = l.game AND c._day = l.day
  WHERE c.game IS NOT NULL AND c.voted_up IS NOT NULL
),
rated AS (
  SELECT game, count(*) AS votes, avg(favourable::INTEGER) AS rating, count(*) FILTER (WHERE outside) AS votes_without,
         avg(favourable::INTEGER) FILTER (WHERE outside) AS rating_without
  FROM votes GROUP BY game
)
SELECT game, votes::BIGINT AS votes, rating,
       (SELECT 1 + count(*) FROM rated o WHERE round(o.rating, 9) > round(r.rating, 9))::BIGINT AS rank,
       votes_without::BIGINT AS votes_without, rating_without,
       CASE WHEN rating_without IS NOT NULL THEN
         (SELECT 1 + count(*) FROM rated o WHERE round(o.rating_without, 9) > round(r.rating_without, 9)) END::BIGINT AS rank_without
FROM rated r
"""

EPISODE_AUTHOR_PROFILE_SQL = "WITH " + LABELED_DAYS_CTE + """,
authors AS (
  SELECT game, _day, coalesce(author_num_reviews <= 3, false) AS a, coalesce(author_num_games_owned BETWEEN 1 AND 10, false) AS b,
         coalesce(author_playtime_at_review < 120, false) AS c
  FROM clean_base WHERE game IS NOT NULL
),
traits AS (
  SELECT game, _day AS day, 'few_reviews' AS trait, a AS has FROM authors
  UNION ALL SELECT game, _day, 'few_games', b FROM authors
  UNION ALL SELECT game, _day, 'little_playtime', c FROM authors
  UNION ALL SELECT game, _day, 'any', a OR b OR c FROM authors
),
shares AS (SELECT game, day, trait, count(*)::BIGINT AS n, avg(has::INTEGER) AS share FROM traits GROUP BY game, day, trait)
SELECT s.game, s.day, s.trait, s.n, s.share,
       (SELECT avg(u.share) FROM shares u WHERE u.game = s.game AND u.trait = s.trait) AS usual_share
FROM shares s JOIN labeled l ON s.game = l.game AND s.day = l.day WHERE l.label = 1
"""

# TF-IDF weights of every clean review, and the labeled reviews.
_WEIGHTS_CTE = LABEL_REVIEWS_CTE + TOKENS_PART + """,
raw AS (
  SELECT c.recommendationid, c.term, c.tf * (ln((1 + (SELECT count(*) FROM tokens)) / (1.0 + v.doc_freq)) + 1) AS w
  FROM counts c JOIN vocab v ON c.term = v.term
),
weights AS (SELECT recommendationid, term, w / sqrt(sum(w * w) OVER (PARTITION BY recommendationid)) AS weight FROM raw)"""

EPISODE_TERMS_VS_BASELINE_SQL = "WITH " + _WEIGHTS_CTE + """,
sizes AS (SELECT game, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0 FROM labeled_reviews GROUP BY game),
means AS (
  SELECT l.game, w.term, coalesce(sum(weight) FILTER (WHERE label = 1), 0) / any_value(n1) AS episode_weight,
         coalesce(sum(weight) FILTER (WHERE label = 0), 0) / any_value(n0) AS other_weight
  FROM labeled_reviews l JOIN weights w ON l.recommendationid IS NOT DISTINCT FROM w.recommendationid
  JOIN sizes s ON s.game = l.game WHERE s.n1 > 0 GROUP BY l.game, w.term
)
SELECT game, row_number() OVER (PARTITION BY game ORDER BY round(episode_weight - other_weight, 9) DESC, term)::INTEGER AS rank,
       term, episode_weight, other_weight, episode_weight - other_weight AS excess
FROM means WHERE round(episode_weight - other_weight, 9) > 0 QUALIFY rank <= 12
"""

# Every pair of episodes, compared term by term.
SIMILAR_EPISODES_SQL = "WITH " + _WEIGHTS_CTE + """,
runs AS (
  SELECT game, day, day - CAST(row_number() OVER (PARTITION BY game ORDER BY day) AS INTEGER) AS run
  FROM labeled WHERE label = 1 AND day IS NOT NULL
),
days AS (SELECT game, day, min(day) OVER (PARTITION BY game, run) AS first_day FROM runs),
placed AS (SELECT l.*, d.first_day FROM labeled_reviews l LEFT JOIN days d ON l.game = d.game AND l.day = d.day),
sizes AS (SELECT game, first_day, count(*) AS n FROM placed GROUP BY game, first_day),
means AS (
  SELECT p.game, p.first_day, w.term, sum(w.weight) / any_value(s.n) AS mean
  FROM placed p JOIN weights w ON p.recommendationid IS NOT DISTINCT FROM w.recommendationid
  JOIN sizes s ON s.game = p.game AND s.first_day IS NOT DISTINCT FROM p.first_day
  GROUP BY p.game, p.first_day, w.term
),
differences AS (
  SELECT game, first_day, term, mean AS v FROM means WHERE first_day IS NOT NULL
  UNION ALL
  SELECT s.game, s.first_day, m.term, -m.mean FROM sizes s JOIN means m ON s.game = m.game AND m.first_day IS NULL
  WHERE s.first_day IS NOT NULL
),
vectors AS (SELECT game, first_day, term, round(sum(v), 12) AS v FROM differences GROUP BY game, first_day, term HAVING round(sum(v), 12) <> 0),
norms AS (SELECT game, first_day, sqrt(sum(v * v)) AS norm FROM vectors GROUP BY game, first_day),
dots AS (
  SELECT a.game, a.first_day, b.game AS other_game, b.first_day AS other_first_day, sum(a.v * b.v) AS dot
  FROM vectors a JOIN vectors b ON a.term = b.term AND a.game <> b.game GROUP BY ALL
),
cosines AS (
  SELECT a.game, a.first_day, b.game AS other_game, b.first_day AS other_first_day, coalesce(dot, 0) / (a.norm * b.norm) AS similarity
  FROM norms a JOIN norms b ON a.game <> b.game
  LEFT JOIN dots d ON d.game = a.game AND d.first_day = a.first_day AND d.other_game = b.game AND d.other_first_day = b.first_day
)
SELECT game, first_day,
       row_number() OVER (PARTITION BY game, first_day ORDER BY round(similarity, 9) DESC, other_game, other_first_day)::INTEGER AS rank,
       other_game, other_first_day, similarity
FROM cosines QUALIFY rank <= 5
"""
