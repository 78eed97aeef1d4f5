"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes one query over the tables registered as
views under their own names (``user_records``, ``landed_files``, ``run_log``,
``gen_requests``). Files that work on bronze or silver start with ``{common}``,
which expands to the shared definitions below, written independently of the
Spark code: ``bronze`` (one row per row_id, null words as null), ``firsts``
(the row claiming each email, normalised, with its rejection reason) and
``silver``. Tests compare each Spark query with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Python's white space (str.isspace) as an RE2 class.
WS = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NULL_WORDS = ("'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', "
              "'#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")
DATA = ("name", "email", "phone", "age", "salary", "address", "signup_date", "status")


def _nullify(c: str) -> str:
    return f"CASE WHEN {c} = '' OR {c} IN ({NULL_WORDS}) THEN NULL ELSE {c} END AS {c}"


MONTH_FIRST = ("coalesce(CAST(try_strptime(replace(signup_date, '/', '-'), '%m-%d-%Y') AS DATE), "
               "CAST(try_strptime(replace(signup_date, '/', '-'), '%d-%m-%Y') AS DATE))")
DAY_FIRST = "CAST(try_strptime(replace(signup_date, '/', '-'), '%d-%m-%Y') AS DATE)"

COMMON_TEMPLATE = f"""WITH bronze AS (
  SELECT DISTINCT row_id, file_id, ingested_at, exported_at,
    {', '.join(_nullify(c) for c in DATA)}
  FROM user_records
),
named AS (
  SELECT * REPLACE (regexp_replace(name, '^{WS}+|{WS}+$', '', 'g') AS name)
  FROM bronze WHERE name IS NOT NULL
),
firsts_raw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY row_id) AS rn FROM named
  ) WHERE rn = 1
),
firsts AS (
  SELECT row_id, file_id, name, email,
    age AS age_raw, salary AS salary_raw, signup_date AS date_raw,
    regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'),
                   '^([0-9]{{3}})([0-9]{{3}})([0-9]{{4}})$', '(\\1) \\2-\\3') AS phone,
    coalesce(CASE WHEN regexp_full_match(age, '{WS}*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?){WS}*')
             THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(age, '([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)
                                          AS DOUBLE)) AS BIGINT) END, -1) AS age,
    CASE WHEN CAST(salary AS BIGINT) < 0 THEN 0 WHEN CAST(salary AS BIGINT) > 200000 THEN 200000
         ELSE CAST(salary AS BIGINT) END AS salary,
    CASE WHEN regexp_full_match(address, '{WS}*') THEN 'Unknown'
         ELSE regexp_replace(regexp_replace(address, '{WS}+', ' ', 'g'), '^{WS}+|{WS}+$', '', 'g') END AS address,
    CASE
      WHEN regexp_full_match(replace(signup_date, '/', '-'), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        THEN CAST(try_strptime(replace(signup_date, '/', '-'), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(replace(signup_date, '/', '-'), '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
        THEN {{year_last}}
    END AS d,
    coalesce(nullif(upper(left(regexp_replace(status, '^{WS}+|{WS}+$', '', 'g'), 1))
                    || lower(substr(regexp_replace(status, '^{WS}+|{WS}+$', '', 'g'), 2)), ''),
             'Unknown') AS status
  FROM firsts_raw
),
judged AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}') THEN 'bad_email'
         WHEN age < 18 OR age > 75 THEN 'bad_age'
         WHEN d IS NULL THEN 'bad_signup_date' END AS reason
  FROM firsts
),
silver AS (
  SELECT name, email, phone, age, salary, address, strftime(d, '%Y-%m-%d') AS signup_date, status,
         row_id, file_id, salary_raw, date_raw, d
  FROM judged WHERE reason IS NULL
),
active AS (
  SELECT *, CAST(year(d) AS INTEGER) AS signup_year, CAST(month(d) AS INTEGER) AS signup_month,
    CASE WHEN age > 18 AND age <= 25 THEN '18-24' WHEN age > 25 AND age <= 35 THEN '25-34'
         WHEN age > 35 AND age <= 45 THEN '35-44' WHEN age > 45 AND age <= 55 THEN '45-54'
         WHEN age > 55 AND age <= 65 THEN '55-64' WHEN age > 65 AND age <= 75 THEN '65-74'
         WHEN age > 75 AND age <= 110 THEN '75+' END AS age_group
  FROM silver WHERE status = 'Active'
)"""
COMMON = COMMON_TEMPLATE.replace("{year_last}", MONTH_FIRST)
COMMON_DAYFIRST = COMMON_TEMPLATE.replace("{year_last}", DAY_FIRST)

# Run-log entries: header lines start an entry, other lines continue it.
ENTRIES = r"""WITH marked AS (
  SELECT line_id, run_id, line,
    regexp_full_match(line, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} - .*? - .*? - .*') AS header
  FROM run_log
),
parts AS (
  SELECT line_id, run_id, header,
    CASE WHEN header THEN TRY_CAST(replace(substr(line, 1, 23), ',', '.') AS TIMESTAMP) END AS logged_at,
    CASE WHEN header THEN regexp_extract(line, '(?s)^.{23} - (.*?) - (.*?) - (.*)$', 1) END AS logger,
    CASE WHEN header THEN regexp_extract(line, '(?s)^.{23} - (.*?) - (.*?) - (.*)$', 2) END AS level,
    CASE WHEN header THEN regexp_extract(line, '(?s)^.{23} - (.*?) - (.*?) - (.*)$', 3) ELSE line END AS text,
    coalesce(max(CASE WHEN header THEN line_id END) OVER (PARTITION BY run_id ORDER BY line_id
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             min(line_id) OVER (PARTITION BY run_id)) AS entry
  FROM marked
),
entries AS (
  SELECT entry AS line_id, run_id, max(logged_at) AS logged_at, max(logger) AS logger, max(level) AS level,
         string_agg(text, chr(10) ORDER BY line_id) AS message
  FROM parts GROUP BY run_id, entry
)"""


def all_queries() -> dict[str, str]:
    def expand(text: str) -> str:
        return (text.replace("{common_dayfirst}", COMMON_DAYFIRST).replace("{common}", COMMON)
                .replace("{entries}", ENTRIES))
    return {p.stem: expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
