"""Reference SQL for the analyses, written for DuckDB over the raw tables.

Each constant states in plain SQL what one analysis returns, over views named
``runners``, ``result_lines`` and ``tally_lines``. The test suite runs them
through DuckDB and compares the answers with the Spark plans, which are
written differently (collapsed copies, island offsets, partition offsets).
"""

from __future__ import annotations

from paddock.sources.results import RESULT_FIELDS

# Trim U+0000-U+0020 from both ends; NULL becomes the empty string.
_TRIM = "coalesce(regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def _trim(c: str) -> str:
    return _TRIM.format(c=c)


# The runners table trimmed, missing values as empty strings.
RUNNERS_CTE = (
    "WITH r AS (SELECT runner_id, "
    + ", ".join(f"{_trim(c)} AS {c}" for c in RESULT_FIELDS)
    + " FROM runners)"
)

# Whole pesos for a trimmed prize text (rates per euro and per pound).
_KEPT = "regexp_replace(prize, '[^0-9.£€]', '', 'g')"
_NUM = f"regexp_extract(replace(replace({_KEPT}, '£', ''), '€', ''), '^[0-9]*[.]?[0-9]*', 0)"
PRIZE_CLP = (
    f"coalesce(TRY_CAST(trunc((CASE WHEN {_NUM} IN ('', '.') THEN 0.0::DOUBLE "
    f"ELSE CAST({_NUM} AS DOUBLE) END) * (CASE WHEN {_KEPT} LIKE '%€%' THEN 1091.0::DOUBLE "
    "ELSE 1278.0::DOUBLE END)) AS BIGINT), 0)"
)
PRIZE_CURRENCY = f"CASE WHEN {_KEPT} LIKE '%€%' THEN 'EUR' ELSE 'GBP' END"

_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_DECIMAL}) THEN CAST({c} AS DOUBLE) END"


_COMBOS = """
  k AS (
    SELECT runner_id, 'HORSE_JOCKEY:' || horse || ' - ' || jockey AS combo, pos
    FROM r WHERE horse <> '' AND jockey <> ''
    UNION ALL
    SELECT runner_id, 'TRAINER_JOCKEY:' || trainer || ' - ' || jockey AS combo, pos
    FROM r WHERE trainer <> '' AND jockey <> '')"""

WINNING_COMBINATIONS = RUNNERS_CTE + "," + _COMBOS + """
SELECT combo, count(*)::BIGINT AS wins FROM k WHERE pos = '1' GROUP BY combo
"""

RANKED_COMBINATIONS = RUNNERS_CTE + "," + _COMBOS + """,
  c AS (SELECT combo, count(*)::BIGINT AS wins FROM k WHERE pos = '1' GROUP BY combo)
SELECT row_number() OVER (ORDER BY wins DESC, combo)::BIGINT AS rank, combo, wins FROM c
"""

TOP_RACED_HORSES = RUNNERS_CTE + """,
  s AS (SELECT horse, count(*) AS races FROM r WHERE horse <> '' GROUP BY horse),
  d AS (SELECT races, max(horse) AS horse FROM s GROUP BY races)
SELECT row_number() OVER (ORDER BY races DESC)::BIGINT AS rank, horse, races::BIGINT AS races
FROM d ORDER BY races DESC LIMIT 10
"""

TOP_EARNING_HORSES = RUNNERS_CTE + f""",
  e AS (SELECT horse, sum({PRIZE_CLP})::BIGINT AS earnings_clp
        FROM r WHERE horse <> '' AND prize <> '' GROUP BY horse)
SELECT row_number() OVER (ORDER BY earnings_clp DESC, horse)::BIGINT AS rank, horse, earnings_clp
FROM e ORDER BY earnings_clp DESC, horse LIMIT 10
"""

MOST_PROLIFIC_SIRES = RUNNERS_CTE + """,
  o AS (SELECT sire, count(DISTINCT horse)::BIGINT AS offspring
        FROM r WHERE horse <> '' AND sire <> '' GROUP BY sire)
SELECT row_number() OVER (ORDER BY offspring DESC, sire)::BIGINT AS rank, sire, offspring
FROM o ORDER BY offspring DESC, sire LIMIT 10
"""

WINS_BY_AGE = RUNNERS_CTE + """
SELECT age, count(*)::BIGINT AS wins FROM r WHERE pos = '1' AND age <> '' GROUP BY age
"""

MOST_WINNING_AGE = RUNNERS_CTE + """
SELECT age, count(*)::BIGINT AS wins FROM r WHERE pos = '1' AND age <> ''
GROUP BY age ORDER BY wins DESC, age LIMIT 1
"""

# Runs over a horse's wins, row by row: a run restarts on the first win and on
# every win dated like the one before it.
_RUNS = """
  w AS (SELECT *, race_date || '|' || race_id || '|' || age || '|' || weight || '|' || jockey
                  || '|' || trainer || '|' || rating AS k
        FROM r WHERE pos = '1' AND horse <> ''),
  o AS (SELECT *, row_number() OVER (PARTITION BY horse ORDER BY k) AS rn,
               lag(race_date) OVER (PARTITION BY horse ORDER BY k) AS pd FROM w),
  s AS (SELECT *, max(CASE WHEN pd IS NULL OR pd = race_date THEN rn END)
                  OVER (PARTITION BY horse ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING
                        AND CURRENT ROW) AS st FROM o)"""

LONGEST_WIN_STREAK = RUNNERS_CTE + "," + _RUNS + """
SELECT horse, count(*)::BIGINT AS total_wins, max(rn - st + 1)::BIGINT AS max_consecutive
FROM s GROUP BY horse
"""

CONSECUTIVE_WINNERS = RUNNERS_CTE + "," + _RUNS + f""",
  g AS (SELECT horse, max(rn - st + 1) AS mc, count(*) AS tw,
               arg_min(rating, k) AS fr, arg_min(age, k) AS fa,
               avg({_number('weight')}) AS aw, avg({_number('rating')}) AS ar,
               arg_min(jockey, k) FILTER (WHERE jockey <> '') AS mj,
               arg_min(trainer, k) FILTER (WHERE trainer <> '') AS mt
        FROM s GROUP BY horse)
SELECT horse, mc::BIGINT AS max_consecutive, tw::BIGINT AS total_wins, fr <> '' AS has_profile,
       CASE WHEN fr <> '' AND fa <> '' THEN fa END AS age,
       CASE WHEN fr <> '' THEN round(aw, 1) END AS avg_weight,
       CASE WHEN fr <> '' THEN mj END AS main_jockey,
       CASE WHEN fr <> '' THEN mt END AS main_trainer,
       CASE WHEN fr <> '' THEN round(ar, 1) END AS avg_rating
FROM g WHERE mc >= 3
"""

STREAKS_BROKEN_BY_LOSSES = RUNNERS_CTE + """,
  st AS (SELECT horse, pos = '1' AS win,
                row_number() OVER (PARTITION BY horse
                                   ORDER BY race_date, race_id, (pos = '1') DESC) AS rn
         FROM r WHERE horse <> ''),
  isl AS (SELECT horse, rn - row_number() OVER (PARTITION BY horse ORDER BY rn) AS grp
          FROM st WHERE win),
  runs AS (SELECT horse, count(*) AS len FROM isl GROUP BY horse, grp),
  tot AS (SELECT horse, count(*) AS starts, count(*) FILTER (WHERE win) AS wins
          FROM st GROUP BY horse)
SELECT t.horse, t.starts::BIGINT AS starts, t.wins::BIGINT AS wins,
       max(len)::BIGINT AS max_consecutive
FROM tot t JOIN runs USING (horse) GROUP BY t.horse, t.starts, t.wins HAVING max(len) >= 3
"""

WINNING_RUNS = RUNNERS_CTE + """
SELECT runner_id, nullif(race_date, '') AS race_date, nullif(race_id, '') AS race_id,
       nullif(horse, '') AS horse, nullif(age, '') AS age, nullif(jockey, '') AS jockey,
       nullif(trainer, '') AS trainer
FROM r WHERE pos = '1'
"""

PARTNERSHIP_KEYS = RUNNERS_CTE + "," + _COMBOS + """
SELECT runner_id, combo FROM k WHERE pos = '1'
"""

PRIZE_IN_CLP = RUNNERS_CTE + f"""
SELECT runner_id, {PRIZE_CURRENCY} AS currency, {PRIZE_CLP} AS prize_clp
FROM r WHERE horse <> '' AND prize <> ''
"""

DISTINCT_WINNERS_PER_JOCKEY = RUNNERS_CTE + """
SELECT jockey, count(*)::BIGINT AS wins, count(DISTINCT horse)::BIGINT AS horses
FROM r WHERE pos = '1' AND horse <> '' AND jockey <> '' GROUP BY jockey
"""

PARTNERSHIP_WINS_PER_YEAR = RUNNERS_CTE + """,
  k AS (
    SELECT substr(race_date, 1, 4) AS year, 'HORSE_JOCKEY:' || horse || ' - ' || jockey AS combo
    FROM r WHERE pos = '1' AND length(race_date) >= 4 AND horse <> '' AND jockey <> ''
    UNION ALL
    SELECT substr(race_date, 1, 4), 'TRAINER_JOCKEY:' || trainer || ' - ' || jockey
    FROM r WHERE pos = '1' AND length(race_date) >= 4 AND trainer <> '' AND jockey <> '')
SELECT year, combo, count(*)::BIGINT AS wins FROM k GROUP BY year, combo
"""

JOCKEY_STRIKE_RATES = RUNNERS_CTE + """
SELECT jockey, count(*)::BIGINT AS rides, count(*) FILTER (WHERE pos = '1')::BIGINT AS wins,
       (count(*) FILTER (WHERE pos = '1'))::DOUBLE / count(*) AS strike_rate
FROM r WHERE jockey <> '' GROUP BY jockey
"""

TRAINER_STRIKE_RATES = RUNNERS_CTE + """
SELECT trainer, count(*)::BIGINT AS runners, count(*) FILTER (WHERE pos = '1')::BIGINT AS wins,
       (count(*) FILTER (WHERE pos = '1'))::DOUBLE / count(*) AS strike_rate
FROM r WHERE trainer <> '' GROUP BY trainer
"""

PARTNERSHIP_STRIKE_RATES = RUNNERS_CTE + "," + _COMBOS + """
SELECT combo, count(*)::BIGINT AS rides, count(*) FILTER (WHERE pos = '1')::BIGINT AS wins,
       (count(*) FILTER (WHERE pos = '1'))::DOUBLE / count(*) AS strike_rate
FROM k GROUP BY combo
"""

EARNINGS_BY_SIRE = RUNNERS_CTE + f"""
SELECT sire, sum({PRIZE_CLP})::BIGINT AS earnings_clp, count(*)::BIGINT AS paid_runs,
       count(DISTINCT horse)::BIGINT AS offspring
FROM r WHERE horse <> '' AND prize <> '' AND sire <> '' GROUP BY sire
"""

EARNINGS_BY_JOCKEY = RUNNERS_CTE + f"""
SELECT jockey, sum({PRIZE_CLP})::BIGINT AS earnings_clp, count(*)::BIGINT AS paid_runs
FROM r WHERE horse <> '' AND prize <> '' AND jockey <> '' GROUP BY jockey
"""

WINNING_OFFSPRING_PER_SIRE = RUNNERS_CTE + """
SELECT sire, count(DISTINCT horse)::BIGINT AS offspring,
       count(DISTINCT horse) FILTER (WHERE pos = '1')::BIGINT AS winners,
       (count(DISTINCT horse) FILTER (WHERE pos = '1'))::DOUBLE / count(DISTINCT horse) AS win_share
FROM r WHERE horse <> '' AND sire <> '' GROUP BY sire
"""

HORSE_CAREER_SUMMARY = RUNNERS_CTE + "," + _RUNS + f""",
  streak AS (SELECT horse, max(rn - st + 1) AS mc FROM s GROUP BY horse),
  career AS (
    SELECT horse, count(*) AS starts, count(*) FILTER (WHERE pos = '1') AS wins,
           coalesce(sum(CASE WHEN prize <> '' THEN {PRIZE_CLP} END), 0) AS earnings_clp,
           min(nullif(race_date, '')) AS first_date, max(nullif(race_date, '')) AS last_date
    FROM r WHERE horse <> '' GROUP BY horse)
SELECT c.horse, starts::BIGINT AS starts, wins::BIGINT AS wins,
       earnings_clp::BIGINT AS earnings_clp, first_date, last_date,
       coalesce(mc, 0)::BIGINT AS max_consecutive
FROM career c LEFT JOIN streak USING (horse)
"""

WINS_BY_AGE_PER_YEAR = RUNNERS_CTE + """
SELECT substr(race_date, 1, 4) AS year, age, count(*)::BIGINT AS wins
FROM r WHERE pos = '1' AND age <> '' AND length(race_date) >= 4 GROUP BY ALL
"""

CUMULATIVE_EARNINGS_BY_HORSE = RUNNERS_CTE + f""",
  p AS (SELECT runner_id, horse, race_date, race_id, {PRIZE_CLP} AS prize_clp
        FROM r WHERE horse <> '' AND prize <> '')
SELECT runner_id, horse,
       row_number() OVER (PARTITION BY horse ORDER BY race_date, race_id, runner_id)::BIGINT AS race_no,
       prize_clp,
       sum(prize_clp) OVER (PARTITION BY horse ORDER BY race_date, race_id, runner_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_clp
FROM p
"""

TOP_EARNERS_PER_SIRE = RUNNERS_CTE + f""",
  e AS (SELECT sire, horse, sum({PRIZE_CLP})::BIGINT AS earnings_clp
        FROM r WHERE horse <> '' AND prize <> '' AND sire <> '' GROUP BY sire, horse),
  k AS (SELECT *, row_number() OVER (PARTITION BY sire ORDER BY earnings_clp DESC, horse) AS rank
        FROM e)
SELECT sire, rank::BIGINT AS rank, horse, earnings_clp FROM k WHERE rank <= 3
"""

MOST_RACED_HORSE_PER_YEAR = RUNNERS_CTE + """,
  c AS (SELECT substr(race_date, 1, 4) AS year, horse, count(*) AS races
        FROM r WHERE horse <> '' AND length(race_date) >= 4 GROUP BY ALL)
SELECT year, horse, races::BIGINT AS races FROM c
WHERE races = (SELECT max(races) FROM c c2 WHERE c2.year = c.year)
"""

TOP_RACED_HORSES_WITH_TIES = RUNNERS_CTE + """,
  s AS (SELECT horse, count(*) AS races FROM r WHERE horse <> '' GROUP BY horse),
  k AS (SELECT horse, rank() OVER (ORDER BY races DESC) AS rank, races FROM s)
SELECT horse, rank::BIGINT AS rank, races::BIGINT AS races FROM k WHERE rank <= 10
"""

AGE_WIN_SHARE = RUNNERS_CTE + """
SELECT age, count(*)::BIGINT AS starts, count(*) FILTER (WHERE pos = '1')::BIGINT AS wins,
       (count(*) FILTER (WHERE pos = '1'))::DOUBLE / count(*) AS win_share
FROM r WHERE age <> '' GROUP BY age
"""

MODAL_PARTNERS_OF_STREAK_WINNERS = RUNNERS_CTE + "," + _RUNS + """,
  h AS (SELECT horse FROM s GROUP BY horse HAVING max(rn - st + 1) >= 3),
  jw AS (SELECT horse, jockey, count(*) AS n,
                row_number() OVER (PARTITION BY horse ORDER BY count(*) DESC, jockey) AS i
         FROM r WHERE pos = '1' AND jockey <> '' GROUP BY horse, jockey),
  tw AS (SELECT horse, trainer, count(*) AS n,
                row_number() OVER (PARTITION BY horse ORDER BY count(*) DESC, trainer) AS i
         FROM r WHERE pos = '1' AND trainer <> '' GROUP BY horse, trainer)
SELECT h.horse, jw.jockey AS main_jockey, coalesce(jw.n, 0)::BIGINT AS jockey_wins,
       tw.trainer AS main_trainer, coalesce(tw.n, 0)::BIGINT AS trainer_wins
FROM h LEFT JOIN jw ON jw.horse = h.horse AND jw.i = 1
       LEFT JOIN tw ON tw.horse = h.horse AND tw.i = 1
"""

DUPLICATE_RESULT_LINES = """
SELECT line, count(*)::BIGINT AS copies, min(line_id) AS first_line_id,
       count(DISTINCT file_name)::BIGINT AS files
FROM result_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""

# Field i (0-based) of a raw line, trimmed; NULL when the line is shorter.
_F = "regexp_replace(string_split(line, ',')[{i}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _field(i: int) -> str:
    return _F.format(i=i + 1)


_REASON = f"""CASE
    WHEN regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '' THEN 'blank'
    WHEN coalesce({_field(14)} = 'pos' OR {_field(19)} IN ('horse', 'age')
                  OR {_field(28)} = 'prize' OR {_field(32)} = 'sire', false) THEN 'header'
    WHEN len(string_split(line, ',')) < 37 THEN 'short'
    ELSE 'accepted' END"""

QUARANTINE_SUMMARY = f"""
SELECT file_name, {_REASON} AS reason, count(*)::BIGINT AS lines
FROM result_lines GROUP BY ALL
"""

PRIZE_PARSE_OUTCOMES = RUNNERS_CTE + f""",
  p AS (SELECT {PRIZE_CURRENCY} AS currency, {PRIZE_CLP} AS prize_clp
        FROM r WHERE horse <> '' AND prize <> '')
SELECT CASE WHEN prize_clp = 0 THEN 'unreadable' ELSE currency END AS outcome,
       count(*)::BIGINT AS rows, sum(prize_clp)::BIGINT AS total_clp
FROM p GROUP BY ALL
"""

HORSES_UNDER_SEVERAL_SIRES = RUNNERS_CTE + """
SELECT horse, list_sort(list(DISTINCT sire)) AS sires, count(DISTINCT sire)::BIGINT AS n_sires,
       count(*)::BIGINT AS rows
FROM r WHERE horse <> '' AND sire <> '' GROUP BY horse HAVING count(DISTINCT sire) >= 2
"""

SAME_DAY_DOUBLE_WINNERS = RUNNERS_CTE + """
SELECT horse, race_date, count(*)::BIGINT AS wins, count(DISTINCT race_id)::BIGINT AS races
FROM r WHERE pos = '1' AND horse <> '' GROUP BY horse, race_date HAVING count(*) >= 2
"""

WINS_PER_RACE_DATE = RUNNERS_CTE + """
SELECT race_date, count(*)::BIGINT AS wins, count(DISTINCT nullif(race_id, ''))::BIGINT AS races
FROM r WHERE pos = '1' AND race_date <> '' GROUP BY race_date
"""

HORSE_NAME_CASE_VARIANTS = RUNNERS_CTE + """
SELECT lower(horse) AS folded, list_sort(list(DISTINCT horse)) AS variants, count(*)::BIGINT AS rows
FROM r WHERE horse <> '' GROUP BY lower(horse) HAVING count(DISTINCT horse) >= 2
"""

RUNNERS_DEDUP = RUNNERS_CTE + """,
  g AS (SELECT min(runner_id) AS runner_id, count(*)::BIGINT AS copies FROM r GROUP BY ALL)
SELECT g.runner_id, g.copies, """ + ", ".join(f"u.{c}" for c in RESULT_FIELDS) + """
FROM g JOIN runners u ON u.runner_id = g.runner_id
"""
# GROUP BY ALL above groups by nothing; the dedup needs the 37 fields as keys.
RUNNERS_DEDUP = RUNNERS_DEDUP.replace(
    "FROM r GROUP BY ALL", "FROM r GROUP BY " + ", ".join(RESULT_FIELDS)
)

SPLIT_RESULT_LINES = """
SELECT line_id, string_split(line, ',') AS fields, len(string_split(line, ','))::INTEGER AS n_fields,
       (CASE WHEN regexp_replace(line, ',+$', '') = '' THEN 0
             ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END)::INTEGER AS n_fields_kept
FROM result_lines
"""

_KEPT_WIDTH = (
    "(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN 0 "
    "ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END)"
)
_WIDTH = "len(string_split(line, ','))"

ROW_ADMISSION = f"""
SELECT line_id,
       coalesce({_KEPT_WIDTH} >= 37 AND {_field(14)} <> 'pos', false) AS for_partnerships,
       coalesce({_WIDTH} >= 20 AND {_field(19)} <> 'horse', false) AS for_starts,
       coalesce({_WIDTH} >= 29 AND {_field(28)} <> 'prize', false) AS for_prizes,
       coalesce({_WIDTH} >= 33 AND {_field(32)} <> 'sire', false) AS for_sires,
       coalesce({_WIDTH} >= 21 AND {_field(19)} <> 'age', false) AS for_ages
FROM result_lines
"""

_ANALYSIS_FIELDS = {
    "race_date": 0, "race_id": 1, "pos": 15, "horse": 19, "age": 20, "weight": 22,
    "jockey": 26, "trainer": 27, "prize": 28, "rating": 29, "sire": 32,
}

NAMED_RESULT_FIELDS = (
    "SELECT line_id, "
    + ", ".join(f"{_field(i)} AS {n}" for n, i in _ANALYSIS_FIELDS.items())
    + " FROM result_lines"
)

RESULT_LINES_INGEST = (
    "SELECT line_id, "
    + ", ".join(f"nullif({_field(i)}, '') AS {n}" for i, n in enumerate(RESULT_FIELDS))
    + f" FROM result_lines WHERE ({_REASON}) = 'accepted'"
)

_TALLY = """
  t AS (SELECT tally_id, line, strpos(line, chr(9)) AS tab FROM tally_lines),
  p AS (SELECT tally_id, substr(line, 1, tab - 1) AS combo, substr(line, tab + 1) AS ct
        FROM t WHERE tab > 0),
  c AS (SELECT tally_id, combo, TRY_CAST(ct AS INTEGER)::BIGINT AS wins FROM p
        WHERE regexp_full_match(ct, '[+-]?[0-9]+') AND TRY_CAST(ct AS INTEGER) IS NOT NULL)"""

READ_PARTNERSHIP_COUNTS = "WITH " + _TALLY + "\nSELECT tally_id, combo, wins FROM c\n"

PARTNERSHIP_RANKING_JOB = "WITH " + _TALLY + """
SELECT row_number() OVER (ORDER BY wins DESC, combo)::BIGINT AS rank, combo, wins FROM c
"""

# Raw lines admitted by an analysis family, with the eleven fields trimmed.
def _lines(source: str = "result_lines", keep: str = "") -> str:
    return (
        "  l AS (SELECT "
        + keep
        + ", ".join(f"coalesce({_field(i)}, '') AS {n}" for n, i in _ANALYSIS_FIELDS.items())
        + f", coalesce({_KEPT_WIDTH} >= 37 AND {_field(14)} <> 'pos', false) AS for_partnerships"
        + f", coalesce({_WIDTH} >= 20 AND {_field(19)} <> 'horse', false) AS for_starts"
        + f", coalesce({_WIDTH} >= 29 AND {_field(28)} <> 'prize', false) AS for_prizes"
        + f", coalesce({_WIDTH} >= 33 AND {_field(32)} <> 'sire', false) AS for_sires"
        + f", coalesce({_WIDTH} >= 21 AND {_field(19)} <> 'age', false) AS for_ages"
        + f" FROM {source})"
    )


_LINES = _lines()

_LINE_COMBOS = """,
  r AS (SELECT * FROM l WHERE for_partnerships),
  k AS (
    SELECT 'HORSE_JOCKEY:' || horse || ' - ' || jockey AS combo FROM r
    WHERE pos = '1' AND horse <> '' AND jockey <> ''
    UNION ALL
    SELECT 'TRAINER_JOCKEY:' || trainer || ' - ' || jockey FROM r
    WHERE pos = '1' AND trainer <> '' AND jockey <> ''),
  c AS (SELECT combo, count(*)::BIGINT AS wins FROM k GROUP BY combo)"""

PARTNERSHIP_WINS_JOB = "WITH " + _LINES + _LINE_COMBOS + "\nSELECT combo, wins FROM c\n"

PARTNERSHIP_TALLY_AUDIT = "WITH " + _LINES + _LINE_COMBOS + ", t AS (" + READ_PARTNERSHIP_COUNTS + """),
  g AS (SELECT combo, count(*) AS n, min(wins) AS low, max(wins) AS high FROM t GROUP BY combo)
SELECT combo, coalesce(n, 0)::BIGINT AS recorded_lines, low AS recorded_min, high AS recorded_max,
       coalesce(wins, 0)::BIGINT AS counted,
       CASE WHEN n IS NULL THEN 'missing' WHEN wins IS NULL THEN 'unfounded'
            WHEN low = wins AND high = wins THEN 'match' ELSE 'differs' END AS status
FROM g FULL JOIN c USING (combo)
"""

PARTNERSHIP_RANKING_FROM_LINES = "WITH " + _LINES + _LINE_COMBOS + """
SELECT row_number() OVER (ORDER BY wins DESC, combo)::BIGINT AS rank, combo, wins FROM c
"""

TOP_RACED_HORSES_JOB = "WITH " + _LINES + """,
  s AS (SELECT horse, count(*) AS races FROM l WHERE for_starts AND horse <> '' GROUP BY horse),
  d AS (SELECT races, max(horse) AS horse FROM s GROUP BY races),
  t AS (SELECT row_number() OVER (ORDER BY races DESC) AS rank, horse, races FROM d
        ORDER BY races DESC LIMIT 10)
SELECT 1::BIGINT AS line_no, 'Top 10 most raced horses:' AS line
UNION ALL SELECT (rank + 1)::BIGINT, horse || chr(9) || races FROM t
"""

TOP_EARNING_HORSES_JOB = "WITH " + _LINES + f""",
  e AS (SELECT horse, sum({PRIZE_CLP})::BIGINT AS earnings_clp
        FROM l WHERE for_prizes AND horse <> '' AND prize <> '' GROUP BY horse),
  t AS (SELECT row_number() OVER (ORDER BY earnings_clp DESC, horse) AS rank, horse, earnings_clp
        FROM e ORDER BY earnings_clp DESC, horse LIMIT 10)
SELECT 1::BIGINT AS line_no, 'Top 10 Caballos con más ganancias (CLP):' AS line
UNION ALL SELECT ((SELECT max(rank) FROM t) - rank + 2)::BIGINT, horse || chr(9) || earnings_clp FROM t
"""

PROLIFIC_SIRES_JOB = "WITH " + _LINES + """,
  o AS (SELECT sire, count(DISTINCT horse)::BIGINT AS offspring
        FROM l WHERE for_sires AND horse <> '' AND sire <> '' GROUP BY sire),
  t AS (SELECT row_number() OVER (ORDER BY offspring DESC, sire) AS rank, sire, offspring
        FROM o ORDER BY offspring DESC, sire LIMIT 10)
SELECT 1::BIGINT AS line_no, 'Top 10 most prolific sires:' AS line
UNION ALL SELECT ((SELECT max(rank) FROM t) - rank + 2)::BIGINT, sire || chr(9) || offspring FROM t
"""

WINS_BY_AGE_JOB = "WITH " + _LINES + """,
  a AS (SELECT age, count(*) AS wins FROM l WHERE for_ages AND pos = '1' AND age <> '' GROUP BY age),
  n AS (SELECT count(*) AS n FROM a),
  b AS (SELECT age, wins FROM a ORDER BY wins DESC, age LIMIT 1)
SELECT row_number() OVER (ORDER BY age)::BIGINT AS line_no, age || chr(9) || wins AS line FROM a
UNION ALL SELECT n + 1, '' FROM n
UNION ALL SELECT n + 2, 'Age with most wins:' FROM n
UNION ALL SELECT n + 3, coalesce((SELECT age || chr(9) || wins FROM b), chr(9) || '0') FROM n
"""

STREAK_WINNERS_JOB = "WITH " + _LINES + """,
  r AS (SELECT * FROM l WHERE for_partnerships),""" + _RUNS + f""",
  g AS (SELECT horse, max(rn - st + 1) AS mc, count(*) AS tw,
               arg_min(rating, k) AS fr, arg_min(age, k) AS fa,
               avg({_number('weight')}) AS aw, avg({_number('rating')}) AS ar,
               arg_min(jockey, k) FILTER (WHERE jockey <> '') AS mj,
               arg_min(trainer, k) FILTER (WHERE trainer <> '') AS mt
        FROM s GROUP BY horse HAVING max(rn - st + 1) >= 3)
SELECT row_number() OVER (ORDER BY horse)::BIGINT AS line_no,
       horse || chr(9) || 'MaxConsecutive:' || mc || ' TotalWins:' || tw || ' ' ||
       CASE WHEN fr <> '' THEN 'Age:' || fa
            || ' AvgWeight:' || coalesce(printf('%.1f', round(aw, 1)), 'N/A')
            || ' MainJockey:' || coalesce(mj, 'N/A')
            || ' MainTrainer:' || coalesce(mt, 'N/A')
            || ' AvgRating:' || coalesce(printf('%.1f', round(ar, 1)), 'N/A')
            ELSE '' END AS line
FROM g
"""

FEED_PARTNERSHIP_WINS = "WITH " + _lines("result_feed") + _LINE_COMBOS + "\nSELECT combo, wins FROM c\n"

FEED_WINS_BY_AGE = "WITH " + _lines("result_feed") + """
SELECT age, count(*)::BIGINT AS wins FROM l WHERE for_ages AND pos = '1' AND age <> '' GROUP BY age
"""

FEED_TOP_EARNING_HORSES = "WITH " + _lines("result_feed") + f""",
  e AS (SELECT horse, sum({PRIZE_CLP})::BIGINT AS earnings_clp
        FROM l WHERE for_prizes AND horse <> '' AND prize <> '' GROUP BY horse)
SELECT row_number() OVER (ORDER BY earnings_clp DESC, horse)::BIGINT AS rank, horse, earnings_clp
FROM e ORDER BY earnings_clp DESC, horse LIMIT 10
"""

_RACE_DAY = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST({c} AS DATE) END"
)

FEED_WINS_PER_RACE_DAY = "WITH " + _lines("result_feed", "received_at, ") + f"""
SELECT race_date, count(*)::BIGINT AS wins,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > {_RACE_DAY.format(c='race_date')})::BIGINT
         AS late_wins
FROM l WHERE for_partnerships AND pos = '1' GROUP BY race_date
"""

FEED_LATE_RESULTS_REPORT = "WITH " + _lines("result_feed", "received_at, ") + f""",
  w AS (SELECT *, CAST(received_at AS DATE) AS arrival_date FROM l WHERE for_partnerships AND pos = '1'
        AND CAST(received_at AS DATE) > {_RACE_DAY.format(c='race_date')}),
  t AS (SELECT arrival_date, 'race_day' AS total, race_date AS total_key FROM w
        UNION ALL SELECT arrival_date, 'age', age FROM w WHERE age <> ''
        UNION ALL SELECT arrival_date, 'partnership', 'HORSE_JOCKEY:' || horse || ' - ' || jockey
        FROM w WHERE horse <> '' AND jockey <> ''
        UNION ALL SELECT arrival_date, 'partnership', 'TRAINER_JOCKEY:' || trainer || ' - ' || jockey
        FROM w WHERE trainer <> '' AND jockey <> '')
SELECT arrival_date, total, total_key, count(*)::BIGINT AS added, any_value(n)::BIGINT AS late_wins
FROM t JOIN (SELECT arrival_date, count(*) AS n FROM w GROUP BY arrival_date) USING (arrival_date)
GROUP BY arrival_date, total, total_key
"""

FEED_RACE_COMPLETENESS = f"""
WITH f AS (SELECT {_field(1)} AS race_id, {_field(19)} AS horse, received_at,
                  CASE WHEN regexp_full_match({_field(14)}, '[0-9]+') THEN TRY_CAST({_field(14)} AS BIGINT) END AS n
           FROM result_feed WHERE {_WIDTH} >= 37 AND {_field(14)} <> 'pos' AND {_field(1)} <> ''),
  e AS (SELECT race_id, max(n) FILTER (WHERE n > 0) AS expected,
               count(DISTINCT horse) FILTER (WHERE horse <> '') AS arrived FROM f GROUP BY race_id),
  a AS (SELECT race_id, min(received_at) AS came FROM f WHERE horse <> '' GROUP BY race_id, horse),
  o AS (SELECT race_id, came, row_number() OVER (PARTITION BY race_id ORDER BY came) AS expected FROM a)
SELECT race_id, expected, arrived, arrived >= expected AS complete, came::TIMESTAMP AS completed_at
FROM e LEFT JOIN o USING (race_id, expected)
"""

FEED_ARRIVAL_LAG = f"""
WITH f AS (SELECT feed_id, received_at, {_field(0)} AS d FROM result_feed WHERE contains(line, ','))
SELECT feed_id, {_RACE_DAY.format(c='d')} AS race_date, received_at::TIMESTAMP AS received_at,
       (CAST(received_at AS DATE) - {_RACE_DAY.format(c='d')})::INTEGER AS lag_days
FROM f
"""

FEED_DEDUP_LINES = """
SELECT feed_id, received_at::TIMESTAMP AS received_at, source, line
FROM result_feed QUALIFY row_number() OVER (PARTITION BY line ORDER BY feed_id) = 1
"""

FEED_INGEST_NAMED = (
    "SELECT feed_id, received_at::TIMESTAMP AS received_at, "
    + ", ".join(f"nullif({_field(i)}, '') AS {n}" for i, n in enumerate(RESULT_FIELDS))
    + f" FROM result_feed WHERE ({_REASON}) = 'accepted'"
)

FEED_RESULTS_UPSERT = f"""
WITH c AS (SELECT feed_id, received_at, {_field(1)} AS race_id, {_field(19)} AS horse,
                  nullif({_field(15)}, '') AS pos
           FROM result_feed WHERE ({_REASON}) = 'accepted')
SELECT race_id, horse, feed_id, received_at::TIMESTAMP AS received_at, pos FROM c
WHERE race_id <> '' AND horse <> ''
QUALIFY row_number() OVER (PARTITION BY race_id, horse ORDER BY received_at DESC, feed_id DESC) = 1
"""

FEED_STREAK_WATCH = "WITH " + _lines("result_feed") + """,
  r AS (SELECT * FROM l WHERE for_partnerships),""" + _RUNS + """
SELECT horse, max(rn - st + 1)::BIGINT AS max_consecutive, count(*)::BIGINT AS total_wins
FROM s GROUP BY horse HAVING max(rn - st + 1) >= 3
"""

# Components by plain reachability: every vertex reaches what its edges reach.
PARTNERSHIP_COMPONENTS = RUNNERS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
  e AS (SELECT 'H:' || horse AS a, 'J:' || jockey AS b FROM r
        WHERE pos = '1' AND horse <> '' AND jockey <> ''
        UNION SELECT 'T:' || trainer, 'J:' || jockey FROM r
        WHERE pos = '1' AND trainer <> '' AND jockey <> ''),
  adj AS (SELECT a AS v, b AS u FROM e UNION SELECT b, a FROM e),
  reach(v, u) AS (SELECT DISTINCT v, v FROM adj
                  UNION SELECT reach.v, adj.u FROM reach JOIN adj ON reach.u = adj.v),
  comp AS (SELECT v, min(u) AS component FROM reach GROUP BY v)
SELECT v AS vertex, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM comp
"""

DRAW_BIAS_BY_COURSE = RUNNERS_CTE + """
SELECT course, CAST(draw AS INTEGER) AS draw, count(*)::BIGINT AS runners,
       count(*) FILTER (WHERE pos = '1')::BIGINT AS wins,
       (count(*) FILTER (WHERE pos = '1'))::DOUBLE / count(*) AS win_share
FROM r WHERE race_type = 'Flat' AND course <> '' AND regexp_full_match(draw, '[0-9]+')
GROUP BY course, CAST(draw AS INTEGER)
"""

FAVOURITE_WIN_RATES = RUNNERS_CTE + """,
  p AS (SELECT race_id, race_type, pos, CAST(dec_odds AS DOUBLE) AS odds FROM r
        WHERE race_id <> '' AND regexp_full_match(dec_odds, '[0-9]+([.][0-9]+)?')),
  f AS (SELECT * FROM p QUALIFY odds = min(odds) OVER (PARTITION BY race_id))
SELECT race_type, count(DISTINCT race_id)::BIGINT AS races, count(*)::BIGINT AS favourites,
       count(*) FILTER (WHERE pos = '1')::BIGINT AS favourite_wins,
       (count(*) FILTER (WHERE pos = '1'))::DOUBLE / count(*) AS strike_rate
FROM f GROUP BY race_type
"""

# Reference SQL by analysis name.
_DAY = "CASE WHEN regexp_full_match(race_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(race_date AS DATE) END"

LAST_RUN_BEFORE_EACH_RACE = RUNNERS_CTE + f""",
  s AS (SELECT * FROM (SELECT runner_id, horse, pos, {_DAY} AS d FROM r WHERE horse <> '') WHERE d IS NOT NULL),
  l AS (SELECT a.runner_id, any_value(a.d) AS d, max(b.d) AS last_date
        FROM s a LEFT JOIN s b ON a.horse = b.horse AND b.d < a.d GROUP BY a.runner_id)
SELECT l.runner_id, last_date, min(p.runner_id) AS last_runner_id,
       nullif(arg_min(p.pos, p.runner_id), '') AS last_pos, (l.d - last_date)::INT AS days_off
FROM l JOIN s USING (runner_id) LEFT JOIN s p ON p.horse = s.horse AND p.d = l.last_date
GROUP BY l.runner_id, last_date, l.d
"""

CAREER_SURVIVAL = RUNNERS_CTE + f""",
  s AS (SELECT * FROM (SELECT horse, race_type, {_DAY} AS d FROM r WHERE horse <> '') WHERE d IS NOT NULL),
  c AS (SELECT horse, min(d) AS a, max(d) AS b FROM s GROUP BY horse),
  t AS (SELECT (b - a)::INT AS days, (SELECT max(d) FROM s) - b > 365 AS gone,
          (SELECT min(race_type) FROM s WHERE s.horse = c.horse AND s.d = c.a) AS first_type FROM c),
  e AS (SELECT first_type, days, count(*)::BIGINT AS ended FROM t WHERE gone GROUP BY ALL),
  k AS (SELECT *, (SELECT count(*) FROM t WHERE t.first_type = e.first_type AND t.days >= e.days)::BIGINT AS at_risk FROM e)
SELECT first_type, days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY first_type ORDER BY days) AS survival FROM k
"""

_RACE_SECONDS = """CASE WHEN regexp_full_match(race_time, '[0-9]+:[0-5][0-9]([.][0-9]+)?')
  THEN split_part(race_time, ':', 1)::DOUBLE * 60 + split_part(race_time, ':', 2)::DOUBLE ELSE 0 END"""

JOCKEYS_BOOKED_TWICE = RUNNERS_CTE + f""",
  s AS (SELECT DISTINCT jockey, race_id, {_DAY} AS d,
          (split_part(off_time, ':', 1)::INT + 1) % 12 * 3600 + split_part(off_time, ':', 2)::INT * 60 AS o,
          {_RACE_SECONDS} AS t
        FROM r WHERE jockey <> '' AND race_id <> '' AND regexp_full_match(off_time, '([1-9]|1[0-2]):[0-5][0-9]'))
SELECT a.jockey, a.d AS race_date, a.race_id AS first_race_id, b.race_id AS second_race_id,
       max(least(a.o + a.t, b.o + b.t) - greatest(a.o, b.o)) AS overlap_seconds
FROM s a JOIN s b ON a.jockey = b.jockey AND a.d = b.d AND a.race_id < b.race_id
  AND a.o <= b.o + b.t AND b.o <= a.o + a.t
GROUP BY ALL
"""

UNBEATEN_PROFILES = RUNNERS_CTE + f""",
  s AS (SELECT year({_DAY}) AS year, horse, pos, CASE WHEN prize <> '' THEN {PRIZE_CLP} ELSE 0 END AS clp,
          CASE WHEN regexp_full_match(age, '[0-9]+') THEN TRY_CAST(age AS INT) END AS age FROM r WHERE horse <> ''),
  h AS (SELECT year, horse, (count(*) FILTER (WHERE pos = '1'))::BIGINT AS wins, sum(clp)::BIGINT AS earnings_clp,
          max(age) AS age FROM s WHERE year IS NOT NULL AND age IS NOT NULL GROUP BY year, horse)
SELECT * FROM h a WHERE NOT EXISTS (
  SELECT 1 FROM h b WHERE a.year = b.year AND b.wins >= a.wins AND b.earnings_clp >= a.earnings_clp AND b.age <= a.age
    AND (b.wins, b.earnings_clp, b.age) <> (a.wins, a.earnings_clp, a.age))
"""

SPEED_FIGURES = RUNNERS_CTE + f""",
  s AS (SELECT runner_id, course, race_type, distance, pos, {_DAY} AS d, {_RACE_SECONDS} AS t
        FROM r WHERE course <> '' AND race_type <> '' AND distance <> ''),
  p AS (SELECT course, race_type, distance, median(t) AS par FROM s
        WHERE pos = '1' AND t > 0 AND d IS NOT NULL GROUP BY ALL),
  g AS (SELECT course, d, median(t / par) AS going FROM s JOIN p USING (course, race_type, distance)
        WHERE pos = '1' AND t > 0 GROUP BY ALL)
SELECT runner_id, par AS par_seconds, going AS going_factor, 100 * par * going / t AS figure
FROM s JOIN p USING (course, race_type, distance) JOIN g USING (course, d) WHERE t > 0
"""

_RACE_FIELDS = ", ".join(RESULT_FIELDS[: RESULT_FIELDS.index("ran") + 1])

RACE_AUDIT = RUNNERS_CTE + f""",
  d AS (SELECT DISTINCT * EXCLUDE runner_id FROM r WHERE race_id <> ''),
  n AS (SELECT *, CASE WHEN regexp_full_match(pos, '[0-9]+') THEN pos::HUGEINT END AS place,
          CASE WHEN regexp_full_match(ran, '[0-9]+') THEN ran::HUGEINT END AS field FROM d),
  a AS (SELECT race_id, count(*)::BIGINT AS runners, count(DISTINCT ({_RACE_FIELDS})) > 1 AS race_fields,
          NOT coalesce(bool_and(field IS NOT NULL), false)
            OR min(field) <> count(DISTINCT nullif(horse, '')) OR max(field) <> count(DISTINCT nullif(horse, '')) AS field_size,
          count(nullif(horse, '')) > count(DISTINCT nullif(horse, '')) AS horse_twice,
          count(nullif(jockey, '')) > count(DISTINCT nullif(jockey, '')) AS jockey_twice,
          NOT bool_or(pos = '1') AS lost FROM n GROUP BY race_id),
  p AS (SELECT race_id, bool_or(place <> k) AS misplaced FROM (
          SELECT race_id, place, rank() OVER (PARTITION BY race_id ORDER BY place) AS k FROM n WHERE place IS NOT NULL)
        GROUP BY race_id)
SELECT race_id, unnest(list_filter([
    CASE WHEN race_fields THEN 'race_fields' END, CASE WHEN field_size THEN 'field_size' END,
    CASE WHEN horse_twice THEN 'horse_twice' END, CASE WHEN jockey_twice THEN 'jockey_twice' END,
    CASE WHEN lost OR misplaced THEN 'positions' END], lambda x: x IS NOT NULL)) AS problem, runners
FROM a LEFT JOIN p USING (race_id)
"""

BY_NAME = {
    "winning_combinations": WINNING_COMBINATIONS,
    "ranked_combinations": RANKED_COMBINATIONS,
    "top_raced_horses": TOP_RACED_HORSES,
    "top_earning_horses": TOP_EARNING_HORSES,
    "most_prolific_sires": MOST_PROLIFIC_SIRES,
    "wins_by_age": WINS_BY_AGE,
    "most_winning_age": MOST_WINNING_AGE,
    "consecutive_winners": CONSECUTIVE_WINNERS,
    "longest_win_streak": LONGEST_WIN_STREAK,
    "streaks_broken_by_losses": STREAKS_BROKEN_BY_LOSSES,
    "winning_runs": WINNING_RUNS,
    "partnership_keys": PARTNERSHIP_KEYS,
    "prize_in_clp": PRIZE_IN_CLP,
    "distinct_winners_per_jockey": DISTINCT_WINNERS_PER_JOCKEY,
    "partnership_wins_per_year": PARTNERSHIP_WINS_PER_YEAR,
    "jockey_strike_rates": JOCKEY_STRIKE_RATES,
    "trainer_strike_rates": TRAINER_STRIKE_RATES,
    "partnership_strike_rates": PARTNERSHIP_STRIKE_RATES,
    "earnings_by_sire": EARNINGS_BY_SIRE,
    "earnings_by_jockey": EARNINGS_BY_JOCKEY,
    "winning_offspring_per_sire": WINNING_OFFSPRING_PER_SIRE,
    "horse_career_summary": HORSE_CAREER_SUMMARY,
    "wins_by_age_per_year": WINS_BY_AGE_PER_YEAR,
    "cumulative_earnings_by_horse": CUMULATIVE_EARNINGS_BY_HORSE,
    "top_earners_per_sire": TOP_EARNERS_PER_SIRE,
    "most_raced_horse_per_year": MOST_RACED_HORSE_PER_YEAR,
    "top_raced_horses_with_ties": TOP_RACED_HORSES_WITH_TIES,
    "age_win_share": AGE_WIN_SHARE,
    "modal_partners_of_streak_winners": MODAL_PARTNERS_OF_STREAK_WINNERS,
    "duplicate_result_lines": DUPLICATE_RESULT_LINES,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "prize_parse_outcomes": PRIZE_PARSE_OUTCOMES,
    "horses_under_several_sires": HORSES_UNDER_SEVERAL_SIRES,
    "same_day_double_winners": SAME_DAY_DOUBLE_WINNERS,
    "wins_per_race_date": WINS_PER_RACE_DATE,
    "horse_name_case_variants": HORSE_NAME_CASE_VARIANTS,
    "runners_dedup": RUNNERS_DEDUP,
    "split_result_lines": SPLIT_RESULT_LINES,
    "row_admission": ROW_ADMISSION,
    "named_result_fields": NAMED_RESULT_FIELDS,
    "result_lines_ingest": RESULT_LINES_INGEST,
    "read_partnership_counts": READ_PARTNERSHIP_COUNTS,
    "write_partnership_counts": WINNING_COMBINATIONS,
    "partnership_wins_job": PARTNERSHIP_WINS_JOB,
    "partnership_ranking_job": PARTNERSHIP_RANKING_JOB,
    "partnership_ranking_from_lines": PARTNERSHIP_RANKING_FROM_LINES,
    "top_raced_horses_job": TOP_RACED_HORSES_JOB,
    "top_earning_horses_job": TOP_EARNING_HORSES_JOB,
    "prolific_sires_job": PROLIFIC_SIRES_JOB,
    "wins_by_age_job": WINS_BY_AGE_JOB,
    "streak_winners_job": STREAK_WINNERS_JOB,
    "feed_partnership_wins": FEED_PARTNERSHIP_WINS,
    "feed_wins_by_age": FEED_WINS_BY_AGE,
    "feed_top_earning_horses": FEED_TOP_EARNING_HORSES,
    "feed_wins_per_race_day": FEED_WINS_PER_RACE_DAY,
    "feed_late_results_report": FEED_LATE_RESULTS_REPORT,
    "feed_race_completeness": FEED_RACE_COMPLETENESS,
    "feed_arrival_lag": FEED_ARRIVAL_LAG,
    "partnership_tally_audit": PARTNERSHIP_TALLY_AUDIT,
    "feed_dedup_lines": FEED_DEDUP_LINES,
    "feed_ingest_named": FEED_INGEST_NAMED,
    "feed_results_upsert": FEED_RESULTS_UPSERT,
    "feed_streak_watch": FEED_STREAK_WATCH,
    "partnership_components": PARTNERSHIP_COMPONENTS,
    "last_run_before_each_race": LAST_RUN_BEFORE_EACH_RACE,
    "career_survival": CAREER_SURVIVAL,
    "jockeys_booked_twice": JOCKEYS_BOOKED_TWICE,
    "race_audit_job": RACE_AUDIT,
    "unbeaten_profiles": UNBEATEN_PROFILES,
    "speed_figures": SPEED_FIGURES,
    "draw_bias_by_course": DRAW_BIAS_BY_COURSE,
    "favourite_win_rates": FAVOURITE_WIN_RATES,
}
