"""Reference statements, in DuckDB SQL, of what the exactly defined jobs return.

They are plain set-based restatements over the raw tables (registered as views
named like the tables) and serve as independent checks of the distributed jobs.
NaN is tested through its text form, which does not depend on column statistics.
"""

from __future__ import annotations

# One row per row_id.
DISTINCT_ROWS = "SELECT DISTINCT ON (row_id) * FROM ranking_rows"


def _nan(c: str) -> str:
    return f"coalesce({c}::VARCHAR = 'nan', false)"


VALID_SCORE = f"coalesce(score > 35 AND score < 65 AND NOT {_nan('score')}, false)"
# Invalid-cell tests of the nine ranking columns, in file order.
INVALID = {
    "institute_id": "institute_id IS NULL",
    "name": "name IS NULL",
    "city": "city IS NULL",
    "state": "state IS NULL",
    "pr_score": f"(pr_score IS NULL OR {_nan('pr_score')} OR pr_score = -1)",
    "pr_rank": f"(pr_rank IS NULL OR {_nan('pr_rank')} OR pr_rank = -1)",
    "score": f"NOT {VALID_SCORE}",
    "year": "(year IS NULL OR year = -1)",
    "overall_rank": "(overall_rank IS NULL OR overall_rank = -1)",
}
MISSING = {
    "institute_id": "institute_id IS NULL", "name": "name IS NULL", "city": "city IS NULL",
    "state": "state IS NULL", "pr_score": f"(pr_score IS NULL OR {_nan('pr_score')})",
    "pr_rank": f"(pr_rank IS NULL OR {_nan('pr_rank')})",
    "score": f"(score IS NULL OR {_nan('score')})", "year": "year IS NULL",
    "overall_rank": "overall_rank IS NULL",
}
N_INVALID = " + ".join(f"({v})::INT" for v in INVALID.values())
ANY_INVALID = " OR ".join(f"({v})" for v in INVALID.values())
RAW_COLUMNS = ["row_id", "institute_id", "name", "city", "state", "pr_score", "pr_rank", "score",
               "year", "overall_rank", "revision", "reported_at", "loaded_at", "source_file"]
TRAIN = ("CAST(('0x' || substr(md5('80:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 "
         "< 7000")
FOLD = r"lower(regexp_replace(regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g'))"

YEARLY_SCORE_SUMMARY = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT year, count(*) AS n_rows, count(DISTINCT institute_id) AS n_institutes,
       count(*) FILTER (WHERE {VALID_SCORE}) AS n_valid_score,
       avg(score) FILTER (WHERE {VALID_SCORE}) AS avg_score,
       min(score) FILTER (WHERE {VALID_SCORE}) AS min_score,
       max(score) FILTER (WHERE {VALID_SCORE}) AS max_score,
       avg(pr_score) FILTER (WHERE NOT {_nan('pr_score')}) AS avg_pr_score
FROM r GROUP BY year
"""

NULL_COUNTS = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_COLUMNS) + " FROM ranking_rows"

DIRTY_ROWS = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT row_id, n_invalid FROM (SELECT row_id, ({N_INVALID})::INT AS n_invalid FROM r)
WHERE n_invalid > 0
"""

ROWS_WITH_NULLS = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT row_id, n_missing FROM (
  SELECT row_id, ({' + '.join(f'({v})::INT' for v in MISSING.values())})::INT AS n_missing FROM r)
WHERE n_missing > 0
"""

INVALID_CELLS = f"WITH r AS ({DISTINCT_ROWS}) " + " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS column_name FROM r WHERE {v}" for c, v in INVALID.items())

INVALID_CELL_SUMMARY = f"WITH r AS ({DISTINCT_ROWS}), cells AS (" + " UNION ALL ".join(
    f"SELECT year, '{c}' AS column_name FROM r WHERE {v}" for c, v in INVALID.items()) + \
    ") SELECT year, column_name, count(*) AS n_invalid FROM cells GROUP BY year, column_name"

CLEAN_ROWS = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT row_id, institute_id, name, city, state, pr_score, pr_rank, score, year, overall_rank
FROM r WHERE NOT ({ANY_INVALID})
"""

INVALIDATE_RANGE = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT row_id, CASE WHEN score IS NULL OR {_nan('score')} THEN score
                    WHEN score > 35 AND score < 65 THEN score ELSE -1.0 END AS score
FROM r
"""

FILL_MISSING = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT row_id, CASE WHEN pr_rank IS NULL OR {_nan('pr_rank')} THEN -1.0 ELSE pr_rank END AS pr_rank
FROM r
"""

DEDUPE_REPLAYED_ROWS = """
SELECT row_id, count(*) AS copies FROM ranking_rows GROUP BY row_id HAVING count(*) > 1
"""

LATE_ROWS_REPORT = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT row_id, institute_id, year, reported_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(reported_at)) / 3600000000.0 AS delay_hours
FROM r WHERE epoch_us(loaded_at) - epoch_us(reported_at) >= 3 * 86400000000
"""

ORPHAN_INSTITUTES = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT institute_id, count(*) AS n_rows, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM r WHERE institute_id NOT IN (SELECT institute_id FROM institutes)
GROUP BY institute_id
"""

CAMPUS_SPREAD = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT institute_id, year, count(*) AS n_rows,
       count(DISTINCT lower(regexp_replace(city, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))) AS n_cities
FROM r GROUP BY institute_id, year
"""

INSTITUTE_PROFILE = f"""
WITH r AS ({DISTINCT_ROWS}),
h AS (SELECT institute_id, count(*) AS n_rows, count(DISTINCT year) AS n_years,
             min(year) AS first_year, max(year) AS last_year FROM r GROUP BY institute_id)
SELECT i.institute_id, i.name, i.kind, s.state_name, coalesce(h.n_rows, 0) AS n_rows,
       coalesce(h.n_years, 0) AS n_years, h.first_year, h.last_year
FROM institutes i LEFT JOIN states s USING (state_code) LEFT JOIN h USING (institute_id)
"""

STRING_INDEX = f"""
WITH r AS ({DISTINCT_ROWS}),
c AS (SELECT institute_id, count(*) AS n_rows FROM r WHERE institute_id IS NOT NULL GROUP BY 1)
SELECT institute_id, n_rows,
       (row_number() OVER (ORDER BY n_rows DESC, institute_id) - 1)::DOUBLE AS idx FROM c
"""

TEXT_DICTIONARIES = f"""
r AS ({DISTINCT_ROWS}),
d AS (SELECT 'institute_id' AS c, institute_id AS v FROM r UNION ALL SELECT 'name', name FROM r
      UNION ALL SELECT 'city', city FROM r UNION ALL SELECT 'state', state FROM r),
cnt AS (SELECT c, v, count(*) AS n FROM d WHERE v IS NOT NULL GROUP BY c, v),
dict AS (SELECT c, v, (row_number() OVER (PARTITION BY c ORDER BY n DESC, v) - 1)::DOUBLE AS idx
         FROM cnt),
coded AS (
  SELECT r.*, i.idx AS institute_id_idx, n.idx AS name_idx, ci.idx AS city_idx, s.idx AS state_idx
  FROM r LEFT JOIN dict i ON i.c = 'institute_id' AND i.v = r.institute_id
  LEFT JOIN dict n ON n.c = 'name' AND n.v = r.name
  LEFT JOIN dict ci ON ci.c = 'city' AND ci.v = r.city
  LEFT JOIN dict s ON s.c = 'state' AND s.v = r.state)
"""

STRING_INDEX_MANY = f"""
WITH {TEXT_DICTIONARIES}
SELECT row_id, institute_id_idx, name_idx, city_idx, state_idx FROM coded
"""

_V = ["institute_id_idx", "name_idx", "city_idx", "state_idx", "pr_score", "pr_rank", "score",
      "year", "overall_rank"]
_BAD = {"institute_id_idx": INVALID["institute_id"], "name_idx": INVALID["name"],
        "city_idx": INVALID["city"], "state_idx": INVALID["state"],
        **{c: INVALID[c] for c in ["pr_score", "pr_rank", "score", "year", "overall_rank"]}}


def _dot(a: str, b: str) -> str:
    return " + ".join(f"{a}.v{k} * {b}.v{k}" for k in range(9))


def _norm(a: str) -> str:
    return "sqrt(" + " + ".join(f"{a}.v{k} * {a}.v{k}" for k in range(9)) + ")"


# Encoded rows: the similarity vector v0..v8 (-1 in invalid cells) and the dirty flag.
ENCODED = TEXT_DICTIONARIES + ", enc AS (SELECT coded.*, " + ", ".join(
    f"CASE WHEN {_BAD[c]} THEN -1.0 ELSE {c}::DOUBLE END AS v{k}" for k, c in enumerate(_V)) + \
    ", " + ", ".join(f"({_BAD[c]}) AS b{k}" for k, c in enumerate(_V)) + \
    f", ({ANY_INVALID}) AS dirty FROM coded)"

PAIRS = ENCODED + f""",
pairs AS (
  SELECT a.row_id, b.row_id AS donor_id,
         CASE WHEN {_norm('a')} * {_norm('b')} = 0 THEN 0.0
              ELSE ({_dot('a', 'b')}) / ({_norm('a')} * {_norm('b')}) END AS similarity
  FROM enc a, enc b WHERE a.dirty AND NOT b.dirty)"""

NEAREST = PAIRS + """,
best AS (SELECT row_id, max(similarity) AS top FROM pairs GROUP BY row_id),
nearest AS (
  SELECT p.row_id, min(p.donor_id) AS donor_id, arg_min(p.similarity, p.donor_id) AS similarity
  FROM pairs p JOIN best USING (row_id) WHERE p.similarity >= best.top - 1e-12
  GROUP BY p.row_id)"""

COSINE_PAIRS = f"WITH {PAIRS} SELECT row_id, donor_id, similarity FROM pairs"

# Nearest donor among donors of the same ranking year; NULL when the year has none.
NEAREST_DONOR_WITHIN_YEAR = "WITH " + NEAREST.replace(
    "WHERE a.dirty AND NOT b.dirty", "WHERE a.dirty AND NOT b.dirty AND a.year = b.year") + """
SELECT e.row_id, n.donor_id, n.similarity FROM enc e LEFT JOIN nearest n USING (row_id)
WHERE e.dirty"""
NEAREST_DONOR = f"WITH {NEAREST} SELECT row_id, donor_id, similarity FROM nearest"
DONOR_REUSE_COUNTS = (f"WITH {NEAREST} SELECT donor_id, count(*) AS n_repaired FROM nearest "
                      "GROUP BY donor_id")


def _typed(c: str, expr: str) -> str:
    return f"({expr})::INT" if c in ("year", "overall_rank") else f"({expr})::DOUBLE"


CLEANED = NEAREST + ", cleaned AS (SELECT row_id, " + ", ".join(
    f"{_typed(c, c)} AS {c}" for c in _V) + \
    ", false AS was_imputed, NULL::BIGINT AS donor_id FROM enc WHERE NOT dirty UNION ALL " + \
    "SELECT e.row_id, " + ", ".join(
        f"{_typed(c, f'CASE WHEN e.b{k} THEN d.{c} ELSE e.{c} END')} AS {c}"
        for k, c in enumerate(_V)) + \
    ", true AS was_imputed, n.donor_id FROM (SELECT * FROM enc WHERE dirty) e " + \
    "LEFT JOIN nearest n USING (row_id) LEFT JOIN enc d ON d.row_id = n.donor_id)"

_CLEAN_COLS = ("row_id, institute_id_idx, name_idx, city_idx, state_idx, pr_score, pr_rank, score, "
               "year, overall_rank, was_imputed, donor_id")
CLEAN_RANKINGS = f"WITH {CLEANED} SELECT {_CLEAN_COLS} FROM cleaned"
DONOR_FILL = f"WITH {CLEANED} SELECT {_CLEAN_COLS} FROM cleaned WHERE was_imputed"
PREVIEW = f"WITH {CLEANED} SELECT {_CLEAN_COLS} FROM cleaned ORDER BY row_id LIMIT 20"

TRAIN_TEST_SPLIT = f"""
SELECT row_id, CASE WHEN {TRAIN} THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT row_id FROM ranking_rows)
"""

SPLIT_COUNTS = f"""
SELECT CASE WHEN {TRAIN} THEN 'train' ELSE 'test' END AS split, count(*) AS n_rows
FROM (SELECT DISTINCT row_id FROM ranking_rows) GROUP BY 1
"""

CURRENT = f"""
r AS ({DISTINCT_ROWS}),
cur AS (SELECT institute_id, year, row_id, revision, loaded_at, name, city, state, pr_score,
               pr_rank, score, overall_rank
        FROM (SELECT *, row_number() OVER (PARTITION BY institute_id, year
                          ORDER BY revision DESC, loaded_at DESC, row_id DESC) AS k FROM r)
        WHERE k = 1)
"""

LATEST_REVISION_MERGE = f"WITH {CURRENT} SELECT * FROM cur"

TOP_RANKED_PER_YEAR = f"""
WITH {CURRENT}
SELECT year, position, institute_id, name, overall_rank FROM (
  SELECT year, (row_number() OVER (PARTITION BY year ORDER BY overall_rank, institute_id))::INT
         AS position, institute_id, name, overall_rank
  FROM cur WHERE overall_rank IS NOT NULL AND overall_rank <> -1)
WHERE position <= 10
"""

RANK_CHANGE_BY_INSTITUTE = f"""
WITH {CURRENT},
k AS (SELECT institute_id, year, overall_rank,
             lag(year) OVER (PARTITION BY institute_id ORDER BY year) AS prev_year,
             lag(overall_rank) OVER (PARTITION BY institute_id ORDER BY year) AS prev_rank
      FROM cur WHERE overall_rank IS NOT NULL AND overall_rank <> -1)
SELECT institute_id, year, prev_year, overall_rank, prev_rank,
       (prev_rank - overall_rank)::INT AS change
FROM k WHERE prev_year IS NOT NULL
"""

INSTITUTE_RANK_HISTORY = f"""
WITH {CURRENT}
SELECT institute_id, year, overall_rank, score, pr_rank,
       lag(year) OVER w AS prev_year, lag(overall_rank) OVER w AS prev_overall_rank,
       lag(score) OVER w AS prev_score, lag(pr_rank) OVER w AS prev_pr_rank
FROM cur WINDOW w AS (PARTITION BY institute_id ORDER BY year)
"""

STATE_KEYS = f"""
keys AS (SELECT {FOLD.format(c='state_name')} AS k, state_code FROM states
         UNION SELECT {FOLD.format(c='state_code')}, state_code FROM states)
"""

STATE_CODES = f"""
WITH r AS ({DISTINCT_ROWS}), {STATE_KEYS}
SELECT r.row_id, r.state, keys.state_code FROM r LEFT JOIN keys ON keys.k = {FOLD.format(c='r.state')}
"""

STATE_YEAR_SUMMARY = f"""
WITH {CURRENT}, {STATE_KEYS},
coded AS (SELECT cur.*, keys.state_code FROM cur LEFT JOIN keys ON keys.k = {FOLD.format(c='cur.state')})
SELECT coded.state_code, s.zone, coded.year, count(*) AS n_institutes,
       avg(coded.score) FILTER (WHERE {VALID_SCORE.replace('score', 'coded.score')}) AS avg_score
FROM coded LEFT JOIN states s USING (state_code)
GROUP BY coded.state_code, s.zone, coded.year
"""

DUPLICATE_CONTENT_GROUPS = f"""
WITH r AS ({DISTINCT_ROWS}),
g AS (SELECT institute_id, name, city, state, pr_score, pr_rank, score, year, overall_rank,
             min(row_id) AS first_row_id, count(*) AS group_size
      FROM r GROUP BY ALL HAVING count(*) > 1)
SELECT r.row_id, g.first_row_id, g.group_size FROM r JOIN g
  ON r.institute_id IS NOT DISTINCT FROM g.institute_id AND r.name IS NOT DISTINCT FROM g.name
 AND r.city IS NOT DISTINCT FROM g.city AND r.state IS NOT DISTINCT FROM g.state
 AND r.pr_score IS NOT DISTINCT FROM g.pr_score AND r.pr_rank IS NOT DISTINCT FROM g.pr_rank
 AND r.score IS NOT DISTINCT FROM g.score AND r.year IS NOT DISTINCT FROM g.year
 AND r.overall_rank IS NOT DISTINCT FROM g.overall_rank
"""

ASSEMBLE_SKIP_INVALID = f"""
WITH r AS ({DISTINCT_ROWS})
SELECT row_id, [pr_score, pr_rank, score, year::DOUBLE, overall_rank::DOUBLE] AS features FROM r
WHERE pr_score IS NOT NULL AND pr_rank IS NOT NULL AND score IS NOT NULL AND year IS NOT NULL
  AND overall_rank IS NOT NULL AND NOT {_nan('pr_score')} AND NOT {_nan('pr_rank')}
  AND NOT {_nan('score')}
"""

_FEATURES = [("name_idx", "name_scaled"), ("state_idx", "state_scaled"), ("score", "score_scaled"),
             ("pr_rank", "pr_rank_scaled"), ("institute_id_idx", "institute_id_scaled")]


def _round3(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 1000 + 0.5) / 1000.0 + 0.0)"


def _scaled(src: str, stats: str) -> str:
    return ", ".join(
        _round3(f"CASE WHEN {stats}.hi_{c} = {stats}.lo_{c} THEN 0.5 "
                f"ELSE ({src}.{c} - {stats}.lo_{c}) / ({stats}.hi_{c} - {stats}.lo_{c}) END") + f" AS {o}"
        for c, o in _FEATURES)


_STATS = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c, _ in _FEATURES)

MINMAX_SCALE = (f"WITH {CLEANED}, st AS (SELECT {_STATS} FROM cleaned) "
                f"SELECT cleaned.row_id, {_scaled('cleaned', 'st')} FROM cleaned, st")

MINMAX_SCALE_TRAIN_ONLY = (
    f"WITH {CLEANED}, st AS (SELECT {_STATS} FROM cleaned WHERE {TRAIN}) "
    f"SELECT cleaned.row_id, {TRAIN.replace('row_id', 'cleaned.row_id')} AS is_train, "
    f"{_scaled('cleaned', 'st')} FROM cleaned, st")

ASSEMBLE = (f"WITH {CLEANED}, st AS (SELECT {_STATS} FROM cleaned), "
            f"sc AS (SELECT cleaned.row_id, {_scaled('cleaned', 'st')} FROM cleaned, st) "
            "SELECT row_id, [" + ", ".join(o for _, o in _FEATURES) + "] AS features FROM sc")

STANDARD_SCALE = f"WITH {CLEANED}, st AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ["pr_score", "pr_rank", "score"]) + \
    " FROM cleaned) SELECT cleaned.row_id, " + ", ".join(
        f"CASE WHEN coalesce(st.s_{c}, 0) = 0 THEN 0.0 ELSE (cleaned.{c} - st.m_{c}) / st.s_{c} END AS {c}_std"
        for c in ["pr_score", "pr_rank", "score"]) + " FROM cleaned, st"

_SCALED_CTE = (f"{CLEANED}, st AS (SELECT {_STATS} FROM cleaned), "
               f"sc AS (SELECT cleaned.row_id, {_scaled('cleaned', 'st')} FROM cleaned, st)")
_NORM = "sqrt(" + " + ".join(f"{o} * {o}" for _, o in _FEATURES) + ")"

L2_NORMALIZE = (f"WITH {_SCALED_CTE} SELECT row_id, CASE WHEN {_NORM} = 0 THEN ["
                + ", ".join(o for _, o in _FEATURES) + "] ELSE ["
                + ", ".join(f"{o} / {_NORM}" for _, o in _FEATURES) + "] END AS features_unit FROM sc")

# Scaled values are rounded to three places in [0, 1], where DuckDB's text form of
# a double is the shortest round-trip form.
VECTOR_TO_TEXT = (f"WITH {_SCALED_CTE} SELECT row_id, "
                  + " || ',' || ".join(f"{o}::VARCHAR" for _, o in _FEATURES)
                  + " AS features_text FROM sc")

DESCRIBE = (f"WITH {_SCALED_CTE}, tr AS (SELECT sc.*, cleaned.year FROM sc JOIN cleaned USING (row_id) "
            f"WHERE {TRAIN.replace('row_id', 'sc.row_id')}) "
            + " UNION ALL ".join(
                f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
                f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max FROM tr"
                for c in ["year"] + [o for _, o in _FEATURES]))

_NUMS = ["pr_score", "pr_rank", "score", "year", "overall_rank"]
CORRELATION_MATRIX = f"WITH {CLEANED} " + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN isnan(corr({a}::DOUBLE, {b}::DOUBLE)) THEN NULL ELSE corr({a}::DOUBLE, {b}::DOUBLE) END "
    f"AS correlation FROM cleaned" for a in _NUMS for b in _NUMS)

ZSCORE_OUTLIERS = f"WITH {CLEANED}, st AS (SELECT year, " + ", ".join(
    f"avg({c}) AS mu_{c}, stddev_samp({c}) AS sd_{c}" for c in ["pr_score", "pr_rank", "score"]) + \
    " FROM cleaned GROUP BY year), z AS (" + " UNION ALL ".join(
        f"SELECT c.row_id, '{c}' AS column_name, c.year, c.{c}::DOUBLE AS value, "
        f"CASE WHEN st.sd_{c} > 0 THEN (c.{c} - st.mu_{c}) / st.sd_{c} END AS z "
        f"FROM cleaned c JOIN st USING (year)" for c in ["pr_score", "pr_rank", "score"]) + \
    ") SELECT row_id, column_name, year, value, z FROM z WHERE abs(z) > 3"

RANK_SCORE_AGREEMENT = f"""
WITH {CURRENT},
k AS (SELECT year, score, overall_rank::DOUBLE AS orank FROM cur
      WHERE {VALID_SCORE} AND overall_rank IS NOT NULL AND overall_rank <> -1),
rk AS (SELECT year,
         rank() OVER (PARTITION BY year ORDER BY score)
           + (count(*) OVER (PARTITION BY year, score) - 1) / 2.0 AS r_score,
         rank() OVER (PARTITION BY year ORDER BY orank)
           + (count(*) OVER (PARTITION BY year, orank) - 1) / 2.0 AS r_rank
       FROM k)
SELECT year, count(*) AS n,
       CASE WHEN isnan(corr(r_score, r_rank)) THEN NULL ELSE corr(r_score, r_rank) END AS spearman
FROM rk GROUP BY year
"""

CLEANING_AUDIT = f"""
WITH {CLEANED}
SELECT (SELECT count(DISTINCT row_id) FROM ranking_rows) AS n_input, count(*) AS n_output,
       count(*) FILTER (WHERE was_imputed) AS n_repaired,
       sum(""" + " + ".join(
    [f"(coalesce({c} IS NULL OR {_nan(c)} OR {c} = -1, true))::INT"
     for c in ["institute_id_idx", "name_idx", "city_idx", "state_idx", "pr_score", "pr_rank"]]
    + ["(NOT " + VALID_SCORE + ")::INT",
       "(coalesce(year IS NULL OR year = -1, true))::INT",
       "(coalesce(overall_rank IS NULL OR overall_rank = -1, true))::INT"]) + """)::BIGINT AS n_bad_cells
FROM cleaned
"""

FIRST_FEATURE_ROUNDED = (
    f"WITH r AS ({DISTINCT_ROWS}) SELECT row_id, {_round3('pr_score')} AS first_value FROM r "
    f"WHERE pr_score IS NOT NULL AND pr_rank IS NOT NULL AND score IS NOT NULL AND year IS NOT NULL "
    f"AND overall_rank IS NOT NULL AND NOT {_nan('pr_score')} AND NOT {_nan('pr_rank')} "
    f"AND NOT {_nan('score')}")

_NUMBER_OK = {
    "decimal": r"(regexp_full_match({v}, '\s*') OR regexp_full_match({v}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')"
               r" OR regexp_full_match({v}, '\s*NaN\s*'))",
    "integer": r"(regexp_full_match({v}, '\s*') OR regexp_full_match({v}, '\s*[+-]?\d+\s*'))",
}
# Delivered CSV lines split by the line rules: quotes delimit, a doubled quote is
# one quote, one trailing carriage return is dropped.
PARSED_LINES = r"""
b AS (SELECT *, regexp_replace(line, '\r$', '') AS body FROM ranking_csv_lines),
p AS (SELECT *,
        (length(body) - length(replace(body, '"', ''))) % 2 = 0 AS quotes_ok,
        length(regexp_replace(body, '"[^"]*"', '', 'g'))
          - length(replace(regexp_replace(body, '"[^"]*"', '', 'g'), ',', '')) + 1 AS n_fields,
        list_transform(regexp_extract_all(body, '(?:^|,)((?:[^,"]|"[^"]*")*)', 1),
          lambda f: CASE WHEN strpos(f, '"') = 0 THEN f
                    ELSE replace(regexp_replace(f, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') END)
          AS vals,
        CASE WHEN line_no = 1 THEN 'header' WHEN body = '' THEN 'empty' ELSE 'data' END AS kind
      FROM b),
c AS (SELECT *, CASE WHEN kind <> 'data' THEN NULL
        WHEN NOT quotes_ok THEN 'unclosed_quote'
        WHEN n_fields < 9 THEN 'too_few_fields'
        WHEN n_fields > 9 THEN 'too_many_fields'
        WHEN NOT (""" + " AND ".join(
    [_NUMBER_OK["decimal"].format(v=f"vals[{i}]") for i in (5, 6, 7)]
    + [_NUMBER_OK["integer"].format(v=f"vals[{i}]") for i in (8, 9)]) + """) THEN 'bad_number'
        END AS reason
      FROM p)
"""

QUARANTINE_MALFORMED_LINES = (f"WITH {PARSED_LINES} SELECT line_id, file_name, line_no, reason "
                              "FROM c WHERE kind = 'data' AND reason IS NOT NULL")


def _text(i: int) -> str:
    return f"CASE WHEN vals[{i}] = '' THEN NULL ELSE vals[{i}] END"


def _num(i: int, t: str) -> str:
    return f"CASE WHEN trim(vals[{i}]) = '' THEN NULL ELSE TRY_CAST(trim(vals[{i}]) AS {t}) END"


INGEST_RANKING_FILES = (
    f"WITH {PARSED_LINES} SELECT line_id, file_name, line_no, {_text(1)} AS institute_id, "
    f"{_text(2)} AS name, {_text(3)} AS city, {_text(4)} AS state, {_num(5, 'DOUBLE')} AS pr_score, "
    f"{_num(6, 'DOUBLE')} AS pr_rank, {_num(7, 'DOUBLE')} AS score, {_num(8, 'INTEGER')} AS year, "
    f"{_num(9, 'INTEGER')} AS overall_rank FROM c WHERE kind = 'data' AND reason IS NULL")

FILE_INVENTORY = f"""
WITH {PARSED_LINES}
SELECT file_name,
       coalesce(bool_or(starts_with(line, chr(65279))) FILTER (WHERE line_no = 1), false) AS has_bom,
       coalesce(bool_or(array_to_string(list_transform(
           string_split(regexp_replace(body, '^' || chr(65279), ''), ','), lambda x: trim(x)), ',')
           = 'Institute ID,Name,City,State,PR Score,PR Rank,Score,Year,Rank')
         FILTER (WHERE line_no = 1), false) AS header_ok,
       count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'empty') AS n_empty,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS n_records,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NOT NULL) AS n_rejected
FROM c GROUP BY file_name
"""

_PCA = ["pr_score", "pr_rank", "score"]


def _pca_shares(scope: str, group: str) -> str:
    """Eigenvalue shares of the correlation matrix of the rounded, min-max scaled
    PCA inputs: for correlations a, b, c and p = sqrt((a^2 + b^2 + c^2) / 3), the
    eigenvalues are 1 + 2p cos(acos(abc / p^3) / 3 + 2 pi k / 3)."""
    g = f"{group}, " if group else ""
    join = f" USING ({group})" if group else " ON true"
    stats = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _PCA)
    scaled = ", ".join(_round3(f"CASE WHEN st.hi_{c} = st.lo_{c} THEN 0.5 ELSE "
                               f"(x.{c} - st.lo_{c}) / (st.hi_{c} - st.lo_{c}) END") + f" AS m_{c}"
                       for c in _PCA)
    return f"""
st AS (SELECT {g}{stats} FROM {scope} {'GROUP BY ' + group if group else ''}),
m AS (SELECT {('x.' + group + ', ') if group else ''}{scaled} FROM {scope} x JOIN st{join}),
co AS (SELECT {g}count(*) AS n_rows, corr(m_pr_score, m_pr_rank) AS a, corr(m_pr_score, m_score) AS b,
              corr(m_pr_rank, m_score) AS c FROM m {'GROUP BY ' + group if group else ''}),
pp AS (SELECT *, sqrt((a * a + b * b + c * c) / 3) AS p FROM co),
ev AS (SELECT *, [1 + 2 * p * cos(acos(greatest(-1.0, least(1.0, a * b * c / (p * p * p)))) / 3),
                  1 + 2 * p * cos(acos(greatest(-1.0, least(1.0, a * b * c / (p * p * p)))) / 3 + 2 * pi() / 3),
                  1 + 2 * p * cos(acos(greatest(-1.0, least(1.0, a * b * c / (p * p * p)))) / 3 + 4 * pi() / 3)]
                 AS e FROM pp),
srt AS (SELECT *, list_reverse(list_sort(e)) AS es FROM ev)"""


PCA_EXPLAINED_VARIANCE = (f"WITH {CLEANED}, {_pca_shares('cleaned', '')} "
                          "SELECT k AS component, es[k] / 3 AS share FROM srt, range(1, 4) t(k)")
PCA_EXPLAINED_VARIANCE = PCA_EXPLAINED_VARIANCE.replace("SELECT k AS", "SELECT k::INT AS")

PCA_BY_YEAR = (f"WITH {CLEANED}, {_pca_shares('cleaned', 'year')} "
               "SELECT year, k::INT AS component, es[k] / 3 AS share, n_rows FROM srt, range(1, 4) t(k)")

# Query name -> reference statement.
BY_QUERY = {
    "yearly_score_summary": YEARLY_SCORE_SUMMARY,
    "null_counts": NULL_COUNTS,
    "dirty_rows": DIRTY_ROWS,
    "rows_with_nulls": ROWS_WITH_NULLS,
    "invalid_cells": INVALID_CELLS,
    "invalid_cell_summary": INVALID_CELL_SUMMARY,
    "clean_rows": CLEAN_ROWS,
    "invalidate_range": INVALIDATE_RANGE,
    "fill_missing": FILL_MISSING,
    "dedupe_replayed_rows": DEDUPE_REPLAYED_ROWS,
    "late_rows_report": LATE_ROWS_REPORT,
    "orphan_institutes": ORPHAN_INSTITUTES,
    "campus_spread": CAMPUS_SPREAD,
    "institute_profile": INSTITUTE_PROFILE,
    "string_index": STRING_INDEX,
    "string_index_many": STRING_INDEX_MANY,
    "cosine_pairs": COSINE_PAIRS,
    "nearest_donor": NEAREST_DONOR,
    "nearest_donor_within_year": NEAREST_DONOR_WITHIN_YEAR,
    "donor_reuse_counts": DONOR_REUSE_COUNTS,
    "clean_rankings": CLEAN_RANKINGS,
    "merge_repaired": CLEAN_RANKINGS,
    "donor_fill": DONOR_FILL,
    "preview": PREVIEW,
    "csv_write_overwrite": CLEAN_RANKINGS,
    "csv_write_new": CLEAN_RANKINGS,
    "train_test_split": TRAIN_TEST_SPLIT,
    "split_counts": SPLIT_COUNTS,
    "latest_revision_merge": LATEST_REVISION_MERGE,
    "top_ranked_per_year": TOP_RANKED_PER_YEAR,
    "rank_change_by_institute": RANK_CHANGE_BY_INSTITUTE,
    "rank_score_agreement": RANK_SCORE_AGREEMENT,
    "cleaning_audit": CLEANING_AUDIT,
    "institute_rank_history": INSTITUTE_RANK_HISTORY,
    "state_codes": STATE_CODES,
    "state_year_summary": STATE_YEAR_SUMMARY,
    "duplicate_content_groups": DUPLICATE_CONTENT_GROUPS,
    "assemble_skip_invalid": ASSEMBLE_SKIP_INVALID,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES,
    "ingest_ranking_files": INGEST_RANKING_FILES,
    "file_inventory": FILE_INVENTORY,
    "minmax_scale": MINMAX_SCALE,
    "minmax_scale_train_only": MINMAX_SCALE_TRAIN_ONLY,
    "assemble": ASSEMBLE,
    "standard_scale": STANDARD_SCALE,
    "first_feature_rounded": FIRST_FEATURE_ROUNDED,
    "l2_normalize": L2_NORMALIZE,
    "vector_to_text": VECTOR_TO_TEXT,
    "describe": DESCRIBE,
    "correlation_matrix": CORRELATION_MATRIX,
    "zscore_outliers": ZSCORE_OUTLIERS,
    "pca_explained_variance": PCA_EXPLAINED_VARIANCE,
    "pca_by_year": PCA_BY_YEAR,
    "incremental_load_rankings": DISTINCT_ROWS,
}
