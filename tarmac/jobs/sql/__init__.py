"""DuckDB statements that state what some jobs return, used to check them.

Each ``<job>.sql`` file is the body of one SELECT named after the job it checks.
It may read the input tables and these common table expressions, which the
statement builder puts in front of it:

  cleaned_records                            every raw row, its values cleaned
  stg_passengers, stg_airports, stg_flights  the staged relations
  fact_rows                                  the fact at full grain: each flight
                                             paired with every passenger row and
                                             airport row sharing its keys
  passenger_versions                         versions built from passenger_changes
"""

from __future__ import annotations

from importlib import resources


def clean(x: str) -> str:
    """Trim spaces; then '', 'NULL', 'null' and 'N/A' are null."""
    return f"(CASE WHEN trim({x}) IN ('', 'NULL', 'null', 'N/A') THEN NULL ELSE trim({x}) END)"


def whole_number(x: str) -> str:
    """A decimal numeral rounded half away from zero to a bigint; null otherwise."""
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(TRY_CAST(trim({x}) AS DECIMAL(38,0)) AS BIGINT) END)")


def mdy_date(x: str) -> str:
    """Strict month/day/year with a four-digit year and a real date; null otherwise."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)")


def pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to one decimal, in integer arithmetic."""
    return f"(CASE WHEN ({whole}) > 0 THEN ((2000 * ({part}) + ({whole})) // (2 * ({whole}))) / 10.0 END)"


STAGING_CTES = f"""
cleaned_records AS (
  SELECT {clean('passenger_id')} AS clean_passenger_id, {clean('first_name')} AS clean_first_name, {clean('last_name')} AS clean_last_name,
         upper({clean('gender')}) AS clean_gender, {whole_number(clean('age'))} AS clean_age, {clean('nationality')} AS clean_nationality,
         {clean('arrival_airport')} AS clean_airport_code, {clean('airport_name')} AS clean_airport_name,
         upper({clean('airport_country_code')}) AS clean_country_code, {clean('country_name')} AS clean_country_name,
         upper({clean('airport_continent')}) AS clean_continent_code, {clean('continents')} AS clean_continent_name, _loaded_at
  FROM flight_records),
stg_passengers AS (
  SELECT DISTINCT {clean('passenger_id')} AS passenger_id, {clean('first_name')} AS first_name,
         {clean('last_name')} AS last_name, upper({clean('gender')}) AS gender,
         {whole_number(clean('age'))} AS age, {clean('nationality')} AS nationality
  FROM flight_records WHERE {clean('passenger_id')} IS NOT NULL),
stg_airports AS (
  SELECT DISTINCT {clean('arrival_airport')} AS airport_code, {clean('airport_name')} AS airport_name,
         upper({clean('airport_country_code')}) AS country_code, {clean('country_name')} AS country_name,
         upper({clean('airport_continent')}) AS continent_code, {clean('continents')} AS continent_name
  FROM flight_records WHERE {clean('arrival_airport')} IS NOT NULL),
stg_flights AS (
  SELECT * FROM (
    SELECT {clean('passenger_id')} AS passenger_id, {clean('arrival_airport')} AS arrival_airport_code,
           {mdy_date(clean('departure_date'))} AS departure_date, {clean('pilot_name')} AS pilot_name,
           {clean('flight_status')} AS flight_status, {clean('ticket_type')} AS ticket_type,
           {clean('passenger_status')} AS passenger_status, _loaded_at, _source_file
    FROM flight_records) s
  WHERE passenger_id IS NOT NULL AND departure_date IS NOT NULL),
fact_rows AS (
  SELECT f.*, p.first_name, p.last_name, p.gender, p.age, p.nationality,
         a.airport_code, a.airport_name, a.country_code, a.country_name, a.continent_code, a.continent_name
  FROM stg_flights f
  JOIN stg_passengers p ON f.passenger_id = p.passenger_id
  JOIN stg_airports a ON f.arrival_airport_code = a.airport_code)
"""


_TRACKED = ("first_name", "last_name", "gender", "age", "nationality")

HISTORY_CTES = f"""
pc_records AS (SELECT DISTINCT ON (change_id) * FROM passenger_changes ORDER BY change_id),
pc_variants AS (SELECT passenger_id, changed_at, {', '.join(_TRACKED)} FROM pc_records GROUP BY ALL),
pc_clean AS (
  SELECT v.* FROM pc_variants v
  JOIN (SELECT passenger_id, changed_at FROM pc_variants GROUP BY 1, 2 HAVING count(*) = 1) p
    USING (passenger_id, changed_at)),
pc_flagged AS (
  SELECT *, lag(changed_at) OVER w AS prev_at,
         {', '.join(f'lag({c}) OVER w AS prev_{c}' for c in _TRACKED)}
  FROM pc_clean WINDOW w AS (PARTITION BY passenger_id ORDER BY changed_at)),
pc_kept AS (
  SELECT * FROM pc_flagged
  WHERE prev_at IS NULL OR {' OR '.join(f'{c} IS DISTINCT FROM prev_{c}' for c in _TRACKED)}),
passenger_versions AS (
  SELECT passenger_id, {', '.join(_TRACKED)}, changed_at AS _valid_from,
         lead(changed_at) OVER (PARTITION BY passenger_id ORDER BY changed_at) AS _valid_to
  FROM pc_kept)
"""


def body(name: str) -> str:
    """The SELECT body of the named statement file."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the statement files."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """One DuckDB statement: the staging CTEs, then the job's SELECT.

    A body that starts with ``WITH`` has its own CTEs appended after the staging ones.
    """
    return compose(body(name))


def compose(text: str) -> str:
    """Put the common table expressions in front of a SELECT body."""
    text = text.strip().rstrip(";")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).strip()
    ctes = STAGING_CTES + "," + HISTORY_CTES
    if text[:4].upper() == "WITH":
        return "WITH " + ctes + ",\n" + text[4:].lstrip()
    return "WITH " + ctes + "\n" + text
