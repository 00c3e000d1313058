"""DuckDB reference queries for the temperature reports, used by tests to verify the Spark results."""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parsed_readings_sql(source: str) -> str:
    """Build a query that nullifies non-finite temperatures and parses the timestamp and date."""
    return f"""
    SELECT * REPLACE (CASE WHEN isfinite(temperature1) THEN temperature1 END AS temperature1,
                      CASE WHEN isfinite(temperature2) THEN temperature2 END AS temperature2),
           CASE WHEN regexp_full_match(date_time, '{_DATE_PATTERN} {_TIME_PATTERN}') AND date_time >= '0001'
                THEN try_cast(date_time AS TIMESTAMP) END AS reading_time,
           CASE WHEN regexp_full_match(date_text, '{_DATE_PATTERN}') AND date_text >= '0001'
                THEN try_cast(date_text AS DATE) END AS reading_date
    FROM {source}"""


def exact_mean_sql(column: str, minus: str = "0") -> str:
    """Build a fixed-point (scale 18) mean expression, rounded half to even to two decimal places."""
    decimal = (
        f"({column}::VARCHAR::DECIMAL(37, 18) - {minus}::VARCHAR::DECIMAL(37, 18))"
    )
    total = f"sum(replace({decimal}::VARCHAR, '.', '')::HUGEINT)"
    divisor = f"(count({column})::HUGEINT * 10000000000000000)"
    half_even_correction = f"(2 * abs({total}) % (4 * {divisor}) = {divisor})::INTEGER"
    half_up = f"(2 * abs({total}) + {divisor}) // (2 * {divisor})"
    return f"(sign({total}) * ({half_up} - {half_even_correction}))::DOUBLE / 100"


def daily_mean_sql(source: str, keys: str = "site, month_text") -> str:
    """Build a query for daily means; a mean is null if any of its readings is missing."""
    means = ", ".join(
        f"CASE WHEN count({name}) = count(*) THEN {exact_mean_sql(name)} END AS {name}"
        for name in ("temperature1", "temperature2")
    )
    return f"""
    SELECT {keys}, reading_date, count(*) AS readings, {means}
    FROM ({parsed_readings_sql(source)}) GROUP BY {keys}, reading_date"""


def site_statistics_sql(source: str) -> str:
    """Build a query for each site's reading time range and per-channel statistics."""
    agg_exprs = ", ".join(
        f"""min(temperature{n}) AS min{n}, max(temperature{n}) AS max{n},
            avg(temperature{n}) AS mean{n}, stddev_samp(temperature{n}) AS sd{n}"""
        for n in (1, 2)
    )
    return f"""
    SELECT site, min(reading_time) AS first_reading, max(reading_time) AS last_reading, {agg_exprs}
    FROM ({parsed_readings_sql(source)}) GROUP BY site"""


def _correlation_sql(other_col: str) -> str:
    non_null_filter = f"FILTER (temperature IS NOT NULL AND {other_col} IS NOT NULL)"
    return f"""count(*) {non_null_filter} AS {other_col}_days,
        CASE WHEN count(DISTINCT temperature) {non_null_filter} > 1 AND count(DISTINCT {other_col}) {non_null_filter} > 1
             THEN corr(temperature, {other_col}) END AS {other_col}_correlation"""


def _unpivot_channels_sql(source: str) -> str:
    return f"""
    SELECT *, 1 AS channel, temperature1 AS temperature, temperature2 AS sibling FROM {source}
    UNION ALL
    SELECT *, 2, temperature2, temperature1 FROM {source}"""


_WITH_READINGS = f"""
WITH reading AS ({parsed_readings_sql("sensor_readings")}), probe AS ({_unpivot_channels_sql("reading")})"""

_WITH_DAYS = f"""
WITH day AS (
    SELECT *, (row_number() OVER (PARTITION BY site ORDER BY reading_date))::INTEGER AS ordinal
    FROM ({daily_mean_sql("sensor_readings", "site")}) WHERE reading_date IS NOT NULL
), point AS ({_unpivot_channels_sql("day")})"""

SENSOR_INVENTORY_SQL = f"""{_WITH_READINGS}
SELECT site, count(DISTINCT source_file) AS file_count, count(*) AS row_count,
       count(DISTINCT (month_text, reading_date)) AS daily_groups,
       count(*) - count(temperature1) AS missing1, count(*) - count(temperature2) AS missing2
FROM reading GROUP BY site
"""

SENSOR_STATS_SQL = site_statistics_sql("sensor_readings")

SENSOR_STATS_LONG_SQL = f"""{_WITH_READINGS}
SELECT site, channel,
       unnest(['Minimum', 'Maximum', 'Average', 'StandardDeviation']) AS statistic,
       unnest([min(temperature), max(temperature), avg(temperature), stddev_samp(temperature)])
           AS stat_value,
       count(temperature) AS readings
FROM probe GROUP BY site, channel
"""

SORTED_TEMPERATURES_SQL = f"""{_WITH_READINGS}
SELECT site, channel, list(temperature ORDER BY temperature) AS temperatures
FROM probe WHERE temperature IS NOT NULL GROUP BY ALL
"""

SENSOR_DAILY_MEAN_SQL = daily_mean_sql("sensor_readings")

SENSOR_COMPLETE_DAILY_MEAN_SQL = daily_mean_sql(
    """(SELECT * FROM sensor_readings
        WHERE COLUMNS(*) IS NOT NULL AND isfinite(temperature1) AND isfinite(temperature2))"""
)

SENSOR_HOURLY_PROFILE_SQL = f"""{_WITH_READINGS}
SELECT site, date_trunc('month', reading_time)::DATE AS month_start,
       hour(reading_time)::INTEGER AS hour_of_day, count(*) AS readings,
       {exact_mean_sql("temperature1")} AS mean1, {exact_mean_sql("temperature2")} AS mean2,
       {exact_mean_sql("temperature2", minus="temperature1")} AS mean_difference,
       count(*) FILTER (temperature2 > temperature1) AS warmer_readings
FROM reading WHERE reading_time IS NOT NULL AND temperature1 + temperature2 IS NOT NULL
GROUP BY 1, 2, 3
"""

SENSOR_SERIES_SQL = f"""{_WITH_DAYS}
SELECT site, channel, reading_date, site || ' Temperature' || channel AS series, ordinal,
       temperature
FROM point
WHERE reading_date BETWEEN DATE '2021-03-01' AND DATE '2021-05-31'
  AND series <> 'rig_2 Temperature1'
"""

SENSOR_DATE_AXIS_SQL = f"""{_WITH_READINGS}
SELECT (row_number() OVER (ORDER BY reading_date))::INTEGER AS ordinal, reading_date,
       count(DISTINCT site) AS sites, count(*) AS readings
FROM reading WHERE reading_date IS NOT NULL GROUP BY reading_date
"""

_IS_MAIN_SITE = "regexp_full_match(site, 'rig_[1-8]')"
_SITE_PIVOT_COLUMNS = ", ".join(
    f"max(temperature{channel}) FILTER (site = 'rig_{number}') AS temp_{number}{channel}"
    for number in range(1, 9)
    for channel in (1, 2)
)

SENSOR_WIDE_SQL = f"""{_WITH_DAYS}
SELECT reading_date, {_SITE_PIVOT_COLUMNS} FROM day WHERE {_IS_MAIN_SITE} GROUP BY reading_date
"""

SENSOR_WIDE_BY_POSITION_SQL = f"""{_WITH_DAYS}
SELECT number::INTEGER AS day_no, max(reading_date) FILTER (site = 'rig_1') AS reading_date,
       {_SITE_PIVOT_COLUMNS}
FROM generate_series(1, 214) numbers (number) LEFT JOIN day ON ordinal = number
GROUP BY number
"""

SENSOR_SERIES_CORRELATION_SQL = f"""{_WITH_DAYS}
SELECT site, channel, {_correlation_sql("baseline")}, {_correlation_sql("sibling")}
FROM point
LEFT JOIN (SELECT reading_date, temperature1 AS baseline FROM day WHERE site = 'rig_1')
    USING (reading_date)
GROUP BY site, channel
"""

SENSOR_GAPS_SQL = f"""{_WITH_READINGS}
SELECT *, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (
    SELECT site, channel,
           lag(reading_time) OVER (PARTITION BY site, channel ORDER BY reading_time) AS gap_start,
           reading_time AS gap_end
    FROM probe WHERE temperature IS NOT NULL AND reading_time IS NOT NULL
)
WHERE gap_seconds > 21600
"""

# Obvious faults in the main and worn-probe tables, used as ground truth to evaluate fault detection.
EVIDENT_FAULTS_SQL = f"""
WITH reading AS ({parsed_readings_sql("(FROM sensor_readings UNION ALL FROM worn_readings)")}),
value AS (
    SELECT DISTINCT * FROM (
        SELECT site, unnest([1, 2]) AS channel, reading_time, unnest([temperature1, temperature2]) AS t
        FROM reading
    ) WHERE t IS NOT NULL AND reading_time IS NOT NULL
), compared AS (
    SELECT *, count(*) OVER six = 6 AND min(t) OVER six = max(t) OVER six AS ends_a_run,
           t - lag(t) OVER in_time AS rise, t - lead(t) OVER in_time AS fall,
           date_diff('second', lag(reading_time) OVER in_time, reading_time) <= 7200
               AND date_diff('second', reading_time, lead(reading_time) OVER in_time) <= 7200 AS is_close
    FROM value
    WINDOW in_time AS (PARTITION BY site, channel ORDER BY reading_time, t), six AS (in_time ROWS 5 PRECEDING)
), judged AS (
    SELECT *, reading_time::DATE AS day,
           CASE WHEN bool_or(ends_a_run) OVER (PARTITION BY site, channel ORDER BY reading_time, t
                                               ROWS BETWEEN 0 PRECEDING AND 5 FOLLOWING) THEN 'stuck'
                WHEN t IN (-127, 85) OR is_close AND (least(rise, fall) > 15 OR greatest(rise, fall) < -15)
                THEN 'spike' END AS fault
    FROM compared
), daily AS (
    SELECT site, channel, day, avg(t) AS mean, median(avg(t)) OVER (PARTITION BY day) AS weather
    FROM judged WHERE fault IS NULL GROUP BY site, channel, day
), fitted AS (
    SELECT *, mean - regr_intercept(mean, weather) OVER probe
                   - regr_slope(mean, weather) OVER probe * weather AS residual
    FROM daily WINDOW probe AS (PARTITION BY site, channel)
), astray AS (
    SELECT *, sign(residual) AS side,
           day - (row_number() OVER (PARTITION BY site, channel, sign(residual) ORDER BY day))::INT AS spell
    FROM fitted WHERE isfinite(residual) AND abs(residual) > 7
), drifting AS (
    SELECT site, channel, day, 'drift' AS drift FROM astray
    QUALIFY count(*) OVER (PARTITION BY site, channel, side, spell) >= 3
)
SELECT site, channel, reading_time, t AS temperature, coalesce(fault, drift) AS fault
FROM judged LEFT JOIN drifting USING (site, channel, day)
"""

SENSOR_CHANNEL_FILL_SQL = f"""{_WITH_READINGS}, line AS (
    SELECT site, channel, count(*) AS training_rows, count(DISTINCT sibling) > 1 AS is_determined,
           regr_slope(temperature, sibling) AS slope,
           regr_intercept(temperature, sibling) AS intercept
    FROM probe WHERE temperature NOT IN (-127, 85) AND sibling NOT IN (-127, 85) GROUP BY ALL
)
SELECT site, source_file, date_time, channel, sibling AS other_temperature,
       coalesce(training_rows, 0) AS training_rows,
       CASE WHEN is_determined THEN intercept + slope * sibling END AS estimate
FROM probe LEFT JOIN line USING (site, channel)
WHERE temperature IS NULL AND sibling NOT IN (-127, 85)
"""

FILE_FAULTS_SQL = f"""{_WITH_READINGS}, classified AS (
    SELECT site, source_file,
           CASE WHEN reading_time IS NULL THEN 'bad_time'
                WHEN date_text IS DISTINCT FROM date_time[:10] THEN 'bad_date'
                WHEN temperature1 IS NULL OR temperature2 IS NULL THEN 'incomplete'
                ELSE 'clean' END AS verdict,
           EXISTS (FROM reading other
                   WHERE other.site = r.site AND other.reading_time = r.reading_time
                     AND other.source_file <> r.source_file) AS is_shared
    FROM reading r
)
SELECT site, source_file, count(*) AS row_count,
       count(*) FILTER (verdict = 'bad_time') AS bad_time,
       count(*) FILTER (verdict = 'bad_date') AS bad_date,
       count(*) FILTER (verdict = 'incomplete') AS incomplete,
       count(*) FILTER (verdict = 'clean') AS clean,
       count(*) FILTER (is_shared) AS overlapping
FROM classified GROUP BY ALL
"""

# The ``file`` CTE holds each file's header; ``record`` pairs that header with each data row's fields.
_WITH_RECORDS = r"""
WITH parsed AS (
    SELECT site, file_path, [
        [
            CASE WHEN regexp_full_match(field, '(?s)".*"') THEN replace(field[2:-2], '""', '"')
                 ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''
    ] AS lines
    FROM logger_files WHERE ends_with(file_path, '.csv')
), file AS (
    SELECT site, file_path, lines[1] AS names FROM parsed WHERE len(lines) > 0
), record AS (
    SELECT site, file_path, lines[1] AS names, unnest(lines[2:]) AS fields FROM parsed
)"""


def _text_field_sql(header: str) -> str:
    return f"nullif(nullif(fields[list_position(names, '{header}')], ''), 'NA')"


def _numeric_field_sql(header: str, pattern: str, data_type: str) -> str:
    value = f"trim({_text_field_sql(header)}, ' ')"
    number = f"try_cast({value} AS {data_type})"
    return f"""CASE WHEN regexp_full_match({value}, '{pattern}') AND isfinite({number}::DOUBLE)
                    THEN {number} END"""


MERGED_LOGGER_FILES_SQL = f"""{_WITH_RECORDS}
SELECT site, file_path AS source_file, {_text_field_sql("DateTime")} AS date_time,
       {_text_field_sql("Date")} AS date_text, {_text_field_sql("Month")} AS month_text,
       {_numeric_field_sql("Year", _INTEGER_PATTERN, "INTEGER")} AS year_number,
       {_numeric_field_sql("Temperature1", _DECIMAL_PATTERN, "DOUBLE")} AS temperature1,
       {_numeric_field_sql("Temperature2", _DECIMAL_PATTERN, "DOUBLE")} AS temperature2
FROM record
"""

SENSOR_FILE_COLUMNS_SQL = rf"""{_WITH_RECORDS}, header AS (
    SELECT *, trim(lower(regexp_replace(regexp_replace(raw_name, '([a-z])([A-Z])', '\1_\2', 'g'),
                                        '[^A-Za-z0-9]+', '_', 'g')), '_') AS words,
           CASE WHEN regexp_matches(words, '^[a-z]') THEN words ELSE 'x' || words END AS name
    FROM (SELECT file_path, site, generate_subscripts(names, 1)::INTEGER AS column_no,
                 unnest(names) AS raw_name FROM file)
), content AS (
    SELECT file_path, column_no, count(*) AS filled,
           CASE WHEN bool_and(regexp_full_match(value, '{_INTEGER_PATTERN}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(value, '{_DECIMAL_PATTERN}|NaN')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT file_path, generate_subscripts(fields, 1) AS column_no,
                 trim(unnest(fields), ' ') AS value FROM record)
    WHERE value NOT IN ('', 'NA') GROUP BY ALL
)
SELECT file_path, header.column_no, site, raw_name,
       concat(name, '__' || nullif(row_number() OVER (PARTITION BY file_path, name
                                                      ORDER BY column_no), 1)) AS column_name,
       coalesce(filled, 0) AS filled, coalesce(inferred_type, 'empty') AS inferred_type
FROM header LEFT JOIN content USING (file_path, column_no)
"""

CHART_POINTS_SQL = f"""{_WITH_DAYS}, axis AS (
    SELECT reading_date, (row_number() OVER (ORDER BY reading_date))::INTEGER AS ordinal
    FROM point WHERE {_IS_MAIN_SITE} AND reading_date >= DATE '2021-02-01' GROUP BY reading_date
), shown AS (
    SELECT 'rig_' || number AS site, channel::INTEGER AS channel
    FROM range(1, 9) AS sites(number), range(1, 3) AS channels(channel) WHERE (number, channel) <> (3, 2)
)
SELECT 'site' AS chart_kind, site, channel, reading_date, site AS title,
       if(site = 'rig_1', ['ShadeTemperature', 'SunTemperature'][channel], 'Temperature' || channel) AS label,
       ordinal, temperature
FROM point
UNION ALL
SELECT 'combined', site, channel, reading_date, 'All Temperature Plots', site || ' ' || channel,
       axis.ordinal, temperature
FROM shown CROSS JOIN axis LEFT JOIN point USING (site, channel, reading_date)
"""

HOURLY_FIGURES_SQL = f"""
SELECT site, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
       min(temperature1) AS min1, max(temperature1) AS max1,
       {exact_mean_sql("temperature1")} AS mean1,
       min(temperature2) AS min2, max(temperature2) AS max2,
       {exact_mean_sql("temperature2")} AS mean2
FROM (SELECT DISTINCT site, reading_time, temperature1, temperature2
      FROM ({parsed_readings_sql("sensor_readings")}) WHERE reading_time IS NOT NULL)
GROUP BY 1, 2
"""
