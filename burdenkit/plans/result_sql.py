"""DuckDB SQL stating what the main queries return, over the raw input tables.

Each constant is one query over views named like the input tables. The SQL is
written from the rules, independently of the Spark plans (the population join
is a plain range and wildcard join, for instance), so comparing the two checks
the Spark design.
"""

from __future__ import annotations

# Feed rows kept by cleaning, one per distinct kept row, with parsed columns.
CLEAN_FEED_CTE = r"""
kept AS (
  SELECT DISTINCT YearStart, YearEnd, LocationAbbr, LocationDesc, Topic, Question, DataValueUnit,
         DataValueType, DataValueAlt, LowConfidenceLimit, HighConfidenceLimit, Stratification1,
         GeoLocation, TopicID, QuestionID, DataValueTypeID
  FROM indicator_feed
),
valid AS (
  SELECT * FROM kept
  WHERE DataValueAlt IS NOT NULL AND DataValueUnit IS NOT NULL AND DataValueType IS NOT NULL
    AND LocationDesc NOT IN ('Guam', 'Puerto Rico', 'United States', 'Virgin Islands')
),
phrases AS (
  SELECT *,
    regexp_extract(Question, 'aged\s*>=\s*(\d+)', 0) AS p_ge,
    regexp_extract(Question, 'aged\s*>\s*(\d+)', 0) AS p_gt,
    regexp_extract(Question, 'aged\s*<=\s*(\d+)', 0) AS p_le,
    regexp_extract(Question, 'aged\s*<\s*(\d+)', 0) AS p_lt,
    regexp_extract(Question, 'aged\s*(\d+)\s*-\s*(\d+)', 0) AS p_rg
  FROM valid
),
positions AS (
  SELECT *,
    CASE WHEN p_ge <> '' THEN strpos(Question, p_ge) END AS at_ge,
    CASE WHEN p_gt <> '' THEN strpos(Question, p_gt) END AS at_gt,
    CASE WHEN p_le <> '' THEN strpos(Question, p_le) END AS at_le,
    CASE WHEN p_lt <> '' THEN strpos(Question, p_lt) END AS at_lt,
    CASE WHEN p_rg <> '' THEN strpos(Question, p_rg) END AS at_rg,
    nullif(strpos(Question, 'youth'), 0) AS at_youth,
    nullif(strpos(Question, 'high school student'), 0) AS at_high,
    nullif(strpos(Question, 'middle school student'), 0) AS at_middle,
    nullif(strpos(Question, 'elementary school student'), 0) AS at_elem
  FROM phrases
),
leftmost AS (
  SELECT *, least(at_ge, at_gt, at_le, at_lt, at_rg, at_youth, at_high, at_middle, at_elem) AS at_first
  FROM positions
),
aged AS (
  SELECT *,
    CASE WHEN at_first IS NULL THEN NULL
         WHEN at_ge = at_first THEN CAST(regexp_extract(p_ge, '(\d+)', 1) AS DOUBLE)
         WHEN at_gt = at_first THEN CAST(regexp_extract(p_gt, '(\d+)', 1) AS DOUBLE) + 1
         WHEN at_le = at_first OR at_lt = at_first THEN 0.0
         WHEN at_rg = at_first THEN CAST(regexp_extract(p_rg, '(\d+)\s*-', 1) AS DOUBLE)
         WHEN at_youth = at_first THEN 18.0
         WHEN at_high = at_first THEN 14.0
         WHEN at_middle = at_first THEN 11.0
         WHEN at_elem = at_first THEN 5.0 END AS AgeStart,
    CASE WHEN at_first IS NULL THEN NULL
         WHEN at_ge = at_first OR at_gt = at_first THEN CAST('Infinity' AS DOUBLE)
         WHEN at_le = at_first THEN CAST(regexp_extract(p_le, '(\d+)', 1) AS DOUBLE)
         WHEN at_lt = at_first THEN CAST(regexp_extract(p_lt, '(\d+)', 1) AS DOUBLE) - 1
         WHEN at_rg = at_first THEN CAST(regexp_extract(p_rg, '-\s*(\d+)', 1) AS DOUBLE)
         WHEN at_youth = at_first THEN 24.0
         WHEN at_high = at_first THEN 18.0
         WHEN at_middle = at_first THEN 13.0
         WHEN at_elem = at_first THEN 10.0 END AS AgeEnd
  FROM leftmost
),
labelled AS (
  SELECT *,
    trim(split_part(lower(trim(Stratification1)), ',', 1)) AS head,
    CASE WHEN strpos(lower(trim(Stratification1)), ',') > 0
         THEN trim(substr(lower(trim(Stratification1)), strpos(lower(trim(Stratification1)), ',') + 1)) END AS tail
  FROM aged
),
strata AS (
  SELECT *,
    CASE WHEN head IN ('overall', 'hispanic', 'american indian or alaska native', 'asian or pacific islander') THEN 'Both'
         WHEN head LIKE '%asian%' OR head LIKE '%black%' OR head LIKE '%white%' OR head LIKE '%other%'
              OR head LIKE '%multiracial%' THEN 'Both'
         WHEN head LIKE '%female%' THEN 'Female'
         WHEN head LIKE '%male%' THEN 'Male' END AS Sex,
    CASE WHEN head IN ('overall', 'hispanic') THEN 'All'
         WHEN head = 'american indian or alaska native' THEN 'AIAN'
         WHEN head = 'asian or pacific islander' THEN 'NHPI'
         WHEN head LIKE '%asian%' THEN 'Asian'
         WHEN head LIKE '%black%' THEN 'Black'
         WHEN head LIKE '%white%' THEN 'White'
         WHEN head LIKE '%other%' THEN 'Other'
         WHEN head LIKE '%multiracial%' THEN 'Multiracial'
         WHEN head LIKE '%male%' THEN 'All' END AS Ethnicity,
    CASE WHEN head = 'overall' THEN 'Both'
         WHEN head = 'hispanic' THEN 'Hispanic'
         WHEN head IN ('american indian or alaska native', 'asian or pacific islander') THEN 'Not Hispanic'
         WHEN head LIKE '%asian%' OR head LIKE '%black%' OR head LIKE '%white%' OR head LIKE '%other%'
              OR head LIKE '%multiracial%' THEN CASE WHEN tail = 'hispanic' THEN 'Hispanic' ELSE 'Not Hispanic' END
         WHEN head LIKE '%male%' THEN 'Both' END AS Origin
  FROM labelled
),
clean AS (
  SELECT YearStart, YearEnd, LocationAbbr AS LocationID, LocationDesc, TopicID, Topic, QuestionID, Question,
    CASE WHEN DataValueUnit IN ('per 100,000', 'per 100,000 residents') THEN 'cases per 100,000'
         ELSE DataValueUnit END AS DataValueUnit,
    DataValueTypeID, DataValueType, DataValueAlt AS DataValue, LowConfidenceLimit, HighConfidenceLimit,
    CASE WHEN regexp_matches(GeoLocation, '^\s*\(\s*[-+0-9.eE]+\s*,\s*[-+0-9.eE]+\s*\)\s*$')
         THEN TRY_CAST(regexp_extract(GeoLocation, '\(\s*([-+0-9.eE]+)\s*,', 1) AS DOUBLE)
         WHEN regexp_matches(GeoLocation, '^\s*(?i:point)\s*\(\s*[-+0-9.eE]+\s+[-+0-9.eE]+\s*\)\s*$')
         THEN TRY_CAST(regexp_extract(GeoLocation, '\s([-+0-9.eE]+)\s*\)', 1) AS DOUBLE) END AS Latitude,
    CASE WHEN regexp_matches(GeoLocation, '^\s*\(\s*[-+0-9.eE]+\s*,\s*[-+0-9.eE]+\s*\)\s*$')
         THEN TRY_CAST(regexp_extract(GeoLocation, ',\s*([-+0-9.eE]+)\s*\)', 1) AS DOUBLE)
         WHEN regexp_matches(GeoLocation, '^\s*(?i:point)\s*\(\s*[-+0-9.eE]+\s+[-+0-9.eE]+\s*\)\s*$')
         THEN TRY_CAST(regexp_extract(GeoLocation, '\(\s*([-+0-9.eE]+)\s', 1) AS DOUBLE) END AS Longitude,
    AgeStart, AgeEnd, Sex, Ethnicity, Origin,
    CASE WHEN Sex IS NOT NULL THEN
      CASE Origin WHEN 'Both' THEN 'B' WHEN 'Hispanic' THEN 'H' ELSE 'NH' END || '_' ||
      CASE Sex WHEN 'Both' THEN 'B' WHEN 'Male' THEN 'M' ELSE 'F' END || '_' || upper(substr(Ethnicity, 1, 5))
    END AS StratificationID
  FROM strata
)
"""

INDICATOR_CLEAN_SQL = "WITH " + CLEAN_FEED_CTE + """
SELECT YearStart, YearEnd, LocationID, LocationDesc, TopicID, Topic, QuestionID, Question, DataValueUnit,
       DataValueTypeID, DataValueType, DataValue, LowConfidenceLimit, HighConfidenceLimit, Latitude, Longitude,
       AgeStart, AgeEnd, Sex, Ethnicity, Origin, StratificationID
FROM clean
"""

QUESTION_DIMENSION_SQL = "WITH " + CLEAN_FEED_CTE + """,
q AS (SELECT QuestionID, min(TopicID) AS TopicID, min(Question) AS Question FROM clean GROUP BY QuestionID)
SELECT q.QuestionID, q.TopicID, q.Question, any_value(c.AgeStart) AS AgeStart, any_value(c.AgeEnd) AS AgeEnd
FROM q JOIN clean c ON c.QuestionID = q.QuestionID AND c.Question = q.Question
GROUP BY q.QuestionID, q.TopicID, q.Question
"""

# Fact rows numbered in the fact order, the question ages and the cohort strata.
FACT_CTE = CLEAN_FEED_CTE + """,
fact AS (
  SELECT row_number() OVER (ORDER BY QuestionID NULLS LAST, LocationID NULLS LAST, YearStart NULLS LAST,
           YearEnd NULLS LAST, StratificationID NULLS LAST, DataValueTypeID NULLS LAST, DataValueUnit NULLS LAST,
           DataValue NULLS LAST, LowConfidenceLimit NULLS LAST, HighConfidenceLimit NULLS LAST) AS LogID,
         YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationID, DataValueUnit, DataValue,
         LowConfidenceLimit, HighConfidenceLimit
  FROM clean
),
qdim AS (
  SELECT QuestionID, arg_min(AgeStart, Question) AS AgeStart, arg_min(AgeEnd, Question) AS AgeEnd
  FROM clean GROUP BY QuestionID
),
sdim AS (
  SELECT StratificationID, min(Sex) AS Sex, min(Ethnicity) AS Ethnicity, min(Origin) AS Origin
  FROM clean WHERE StratificationID IS NOT NULL GROUP BY StratificationID
),
obs AS (
  SELECT f.*, q.AgeStart, q.AgeEnd, s.Sex, s.Ethnicity, s.Origin
  FROM fact f LEFT JOIN qdim q USING (QuestionID) LEFT JOIN sdim s USING (StratificationID)
)
"""

# Long census cells with the synthetic Other ethnicity.
CELLS_CTE = r"""
wide AS (
  SELECT 2000 AS y0, NAME, SEX, ORIGIN, RACE, AGE,
    [POPESTIMATE72000, POPESTIMATE72001, POPESTIMATE72002, POPESTIMATE72003, POPESTIMATE72004,
     POPESTIMATE72005, POPESTIMATE72006, POPESTIMATE72007, POPESTIMATE72008, POPESTIMATE72009] AS pops
  FROM census_2000s WHERE SEX <> 0 AND ORIGIN <> 0
  UNION ALL
  SELECT 2010, NAME, SEX, ORIGIN, RACE, AGE,
    [POPESTIMATE2010, POPESTIMATE2011, POPESTIMATE2012, POPESTIMATE2013, POPESTIMATE2014,
     POPESTIMATE2015, POPESTIMATE2016, POPESTIMATE2017, POPESTIMATE2018, POPESTIMATE2019]
  FROM census_2010s WHERE SEX <> 0 AND ORIGIN <> 0
  UNION ALL
  SELECT 2020, NAME, SEX, ORIGIN, RACE, AGE,
    [POPESTIMATE2020, POPESTIMATE2021, POPESTIMATE2022, POPESTIMATE2023, POPESTIMATE2024]
  FROM census_2020s WHERE SEX <> 0 AND ORIGIN <> 0
),
race_cells AS (
  SELECT p.place_code AS StateID, w.y0 + i - 1 AS Year, w.AGE AS Age,
    CASE w.SEX WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS Sex,
    CASE w.RACE WHEN 1 THEN 'White' WHEN 2 THEN 'Black' WHEN 3 THEN 'AIAN' WHEN 4 THEN 'Asian'
                WHEN 5 THEN 'NHPI' WHEN 6 THEN 'Multiracial' END AS Ethnicity,
    CASE w.ORIGIN WHEN 1 THEN 'Not Hispanic' WHEN 2 THEN 'Hispanic' END AS Origin,
    w.pops[i] AS Population
  FROM wide w LEFT JOIN places p ON p.place_name = w.NAME,
       range(1, len(w.pops) + 1) AS r(i)
),
cells AS (
  SELECT StateID, Year, Age, Sex, Ethnicity, Origin, Population FROM race_cells
  UNION ALL
  SELECT StateID, Year, Age, Sex, 'Other', Origin, CAST(trunc(0.05 * sum(Population)) AS BIGINT)
  FROM race_cells GROUP BY StateID, Year, Age, Sex, Origin
)
"""

# The population of every observation by a plain range and wildcard join.
ENRICHED_CTE = FACT_CTE + "," + CELLS_CTE + """,
matched AS (
  SELECT o.LogID, sum(c.Population) AS Population
  FROM obs o JOIN cells c
    ON c.StateID = o.LocationID AND c.Year BETWEEN o.YearStart AND o.YearEnd
   AND ((o.AgeStart IS NULL AND o.AgeEnd IS NULL)
        OR c.Age BETWEEN o.AgeStart AND (CASE WHEN o.AgeEnd = 'Infinity'::DOUBLE THEN 85 ELSE o.AgeEnd END))
   AND (o.Sex = 'Both' OR o.Sex = c.Sex)
   AND (o.Ethnicity = 'All' OR o.Ethnicity = c.Ethnicity)
   AND (o.Origin = 'Both' OR o.Origin = c.Origin)
  GROUP BY o.LogID
),
enriched AS (
  SELECT f.*, CAST(m.Population AS BIGINT) AS Population FROM fact f LEFT JOIN matched m USING (LogID)
),
events AS (
  SELECT e.*,
    CASE
      WHEN upper(DataValueTypeID) IN ('USD', 'MEDIAN', 'AGEADJMEAN', 'NMBR', 'MEAN') THEN DataValue
      WHEN upper(DataValueTypeID) IN ('AGEADJPREV', 'CRDPREV', 'PRCT', 'PREV') AND DataValueUnit = '%'
        THEN DataValue / 100 * Population
      WHEN upper(DataValueTypeID) IN ('CRDRATE', 'AGEADJRATE') AND DataValueUnit = 'cases per 1,000'
        THEN DataValue / 1000 * Population
      WHEN upper(DataValueTypeID) IN ('CRDRATE', 'AGEADJRATE') AND DataValueUnit = 'cases per 10,000'
        THEN DataValue / 10000 * Population
      WHEN upper(DataValueTypeID) IN ('CRDRATE', 'AGEADJRATE', 'AVGANNCRDRATE', 'AVGANNAGEADJRATE')
        AND DataValueUnit = 'cases per 100,000' THEN DataValue / 100000 * Population
      WHEN upper(DataValueTypeID) IN ('CRDRATE', 'AGEADJRATE', 'AGESEXRACEADJRATE')
        AND DataValueUnit = 'cases per 1,000,000' THEN DataValue / 1000000 * Population
      WHEN upper(DataValueTypeID) = 'PERCAPALC' AND DataValueUnit = 'gallons' THEN DataValue * Population
      ELSE DataValue END AS TotalEvents
  FROM enriched e
)
"""

ATTACH_POPULATION_SQL = "WITH " + ENRICHED_CTE + """
SELECT LogID, YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationID, DataValueUnit,
       DataValue, LowConfidenceLimit, HighConfidenceLimit, Population
FROM enriched
"""

ESTIMATED_EVENTS_SQL = "WITH " + ENRICHED_CTE + """
SELECT LogID, QuestionID, LocationID, YearStart, YearEnd, StratificationID, DataValueTypeID, DataValueUnit,
       DataValue, Population, TotalEvents
FROM events
"""

TOP_STATES_PER_YEAR_SQL = "WITH " + ENRICHED_CTE + """,
per_state AS (
  SELECT YearStart AS Year, LocationID, avg(TotalEvents) AS Affected
  FROM events
  WHERE QuestionID = 'ALC2_2' AND upper(DataValueTypeID) = 'CRDPREV' AND StratificationID = 'B_B_ALL'
    AND YearStart = YearEnd AND TotalEvents IS NOT NULL
  GROUP BY YearStart, LocationID
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Year ORDER BY round(Affected, 6) DESC, LocationID) AS Rank
  FROM per_state
),
loc AS (SELECT LocationID, min(LocationDesc) AS LocationDesc FROM clean GROUP BY LocationID)
SELECT CAST(Year AS INTEGER) AS Year, CAST(Rank AS INTEGER) AS Rank, r.LocationID, l.LocationDesc, Affected
FROM ranked r LEFT JOIN loc l USING (LocationID)
WHERE Rank <= 5
"""

COHORT_POPULATION_BY_YEAR_SQL = "WITH " + CELLS_CTE + """
SELECT CAST(Year AS INTEGER) AS Year, CAST(sum(Population) AS BIGINT) AS Population
FROM cells WHERE StateID = 'UI' AND Age BETWEEN 18 AND 85
GROUP BY Year
"""

STATE_POPULATION_TOTALS_SQL = "WITH " + CELLS_CTE + """
SELECT c.StateID, p.place_name AS State, CAST(c.Year AS INTEGER) AS Year, CAST(sum(c.Population) AS BIGINT) AS Population
FROM cells c LEFT JOIN places p ON p.place_code = c.StateID
GROUP BY c.StateID, p.place_name, c.Year
"""

DIAGNOSIS_GROUP_STATS_SQL = """
SELECT state, year_diagnosed, disease, count(*) AS n_patients, avg(age) AS mean_age,
       CAST(sum(age) AS BIGINT) AS sum_age
FROM diagnoses GROUP BY state, year_diagnosed, disease
"""

STATE_TOTALS_CLEAN_SQL = r"""
SELECT DISTINCT trim(State) AS State, Year,
  CASE WHEN regexp_matches(replace(trim(Population), ',', ''), '^\d+(\.\d+)?$')
       THEN CAST(round(CAST(replace(trim(Population), ',', '') AS DECIMAL(38, 10)) * 1000) AS BIGINT) END AS Population
FROM state_totals
"""

LOCATION_DOMAIN_DIFFERENCE_SQL = """
SELECT DISTINCT LocationDesc FROM indicator_feed
WHERE LocationDesc IS NOT NULL
  AND LocationDesc NOT IN (SELECT trim(State) FROM state_totals WHERE State IS NOT NULL)
"""

DISTINCT_UNIT_TYPE_PAIRS_SQL = "WITH " + CLEAN_FEED_CTE + """
SELECT DataValueUnit, DataValueTypeID,
       array_to_string(list_sort(list_distinct(list(DataValueType))), ' | ') AS types_seen,
       count(*) AS n_rows
FROM clean GROUP BY DataValueUnit, DataValueTypeID
"""

LATEST_YEAR_ROWS_SQL = "WITH " + CLEAN_FEED_CTE + """
SELECT YearStart, YearEnd, LocationID, LocationDesc, Topic, QuestionID, DataValue, Latitude, Longitude,
       StratificationID
FROM clean WHERE YearStart = (SELECT max(YearStart) FROM clean)
"""

VALUE_COUNTS_SQL = """
WITH long AS (
  SELECT 'Topic' AS column_name, Topic AS value FROM indicator_feed
  UNION ALL SELECT 'DataValueUnit', DataValueUnit FROM indicator_feed
  UNION ALL SELECT 'DataValueTypeID', DataValueTypeID FROM indicator_feed
  UNION ALL SELECT 'Stratification1', Stratification1 FROM indicator_feed
  UNION ALL SELECT 'LocationAbbr', LocationAbbr FROM indicator_feed
  UNION ALL SELECT 'DataSource', DataSource FROM indicator_feed
),
counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C") AS rank FROM counts
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, n FROM ranked WHERE rank <= 10
"""

MOVING_AVERAGE_7_SQL = """
SELECT transaction_id, user_id, transaction_date, amount,
       avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY transaction_date, transaction_id
                                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM payments
"""

MOVING_MEDIAN_7_SQL = """
SELECT transaction_id, user_id, transaction_date, amount,
       median(CAST(amount AS DOUBLE)) OVER (PARTITION BY user_id ORDER BY transaction_date, transaction_id
                                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_median
FROM payments
"""

# Dimension labels of the indicator star.
DIMS_CTE = """,
qd AS (SELECT QuestionID, min(TopicID) AS TopicID, min(Question) AS Question,
              arg_min(AgeStart, Question) AS AgeStart, arg_min(AgeEnd, Question) AS AgeEnd
       FROM clean GROUP BY QuestionID),
td AS (SELECT TopicID, min(Topic) AS Topic FROM clean GROUP BY TopicID),
vd AS (SELECT DataValueTypeID, min(DataValueType) AS DataValueType FROM clean GROUP BY DataValueTypeID),
ld AS (SELECT LocationID, min(LocationDesc) AS LocationDesc,
              min(struct_pack(la := Latitude, lo := Longitude)) FILTER (WHERE Latitude IS NOT NULL) AS pt
       FROM clean GROUP BY LocationID)
"""

LOCATION_DIMENSION_SQL = "WITH " + CLEAN_FEED_CTE + DIMS_CTE + """
SELECT LocationID, LocationDesc, pt.la AS Latitude, pt.lo AS Longitude FROM ld
"""

STRATIFICATION_DIMENSION_SQL = "WITH " + FACT_CTE + """
SELECT StratificationID, Sex, Ethnicity, Origin FROM sdim
"""

INDICATOR_STAR_BUILD_SQL = "WITH " + FACT_CTE + """
SELECT LogID, YearStart, YearEnd, LocationID, QuestionID, DataValueTypeID, StratificationID, DataValueUnit,
       DataValue, LowConfidenceLimit, HighConfidenceLimit
FROM fact
"""

DISTINCT_COHORTS_SQL = "WITH " + FACT_CTE + """
SELECT LocationID, YearStart, YearEnd, AgeStart, AgeEnd, Sex, Ethnicity, Origin, count(*) AS n_observations
FROM obs GROUP BY ALL
"""

UNMATCHED_OBSERVATIONS_SQL = "WITH " + ENRICHED_CTE + """
SELECT o.LogID, o.LocationID, o.YearStart, o.YearEnd, o.AgeStart, o.AgeEnd, o.Sex, o.Ethnicity, o.Origin
FROM obs o JOIN enriched e USING (LogID) WHERE e.Population IS NULL
"""

DENORMALIZED_FACT_SQL = "WITH " + ENRICHED_CTE + DIMS_CTE + """
SELECT e.LogID, e.YearStart, e.YearEnd, e.LocationID, ld.LocationDesc, ld.pt.la AS Latitude, ld.pt.lo AS Longitude,
       e.QuestionID, qd.Question, qd.AgeStart, qd.AgeEnd, qd.TopicID, td.Topic, e.DataValueTypeID, vd.DataValueType,
       e.StratificationID, sdim.Sex, sdim.Ethnicity, sdim.Origin, e.DataValueUnit, e.DataValue,
       e.LowConfidenceLimit, e.HighConfidenceLimit, e.Population
FROM enriched e LEFT JOIN ld USING (LocationID) LEFT JOIN qd USING (QuestionID) LEFT JOIN td ON td.TopicID = qd.TopicID
     LEFT JOIN vd USING (DataValueTypeID) LEFT JOIN sdim USING (StratificationID)
"""

RATE_FROM_COUNTS_SQL = "WITH " + ENRICHED_CTE + """
SELECT LogID, DataValue, Population,
       CASE WHEN Population IS NULL OR Population = 0 THEN NULL ELSE DataValue / Population * 100000 END AS Rate
FROM enriched WHERE upper(DataValueTypeID) = 'NMBR'
"""

# Estimated events of the population family, with dimension labels.
FAMILY_CTE = ENRICHED_CTE + DIMS_CTE + """,
fam AS (
  SELECT ev.*, qd.TopicID, qd.Question, sdim.Sex, sdim.Ethnicity, sdim.Origin
  FROM events ev LEFT JOIN qd USING (QuestionID) LEFT JOIN sdim USING (StratificationID)
  WHERE upper(ev.DataValueTypeID) NOT IN ('PERCAPALC', 'MEDIAN', 'AGEADJMEAN', 'USD', 'MEAN')
)
"""

TOPIC_BURDEN_SQL = "WITH " + FAMILY_CTE + """
SELECT f.TopicID, td.Topic, avg(TotalEvents) AS AvgEvents, count(*) AS n_rows
FROM fam f LEFT JOIN td USING (TopicID) GROUP BY f.TopicID, td.Topic
"""

QUESTION_STATE_BURDEN_SQL = "WITH " + FAMILY_CTE + """
SELECT QuestionID, StratificationID, f.LocationID, any_value(TopicID) AS TopicID, any_value(Question) AS Question,
       any_value(Sex) AS Sex, any_value(Ethnicity) AS Ethnicity, any_value(Origin) AS Origin,
       any_value(ld.LocationDesc) AS LocationDesc, avg(TotalEvents) AS AvgEvents, count(*) AS n_rows
FROM fam f LEFT JOIN ld USING (LocationID) GROUP BY QuestionID, StratificationID, f.LocationID
"""

BURDEN_BREAKDOWN_SQL = "WITH " + FAMILY_CTE + """
SELECT 'Sex' AS dimension, Sex AS value, avg(TotalEvents) AS AvgEvents, sum(TotalEvents) AS SumEvents, count(*) AS n_rows
FROM fam GROUP BY Sex
UNION ALL SELECT 'Ethnicity', Ethnicity, avg(TotalEvents), sum(TotalEvents), count(*) FROM fam GROUP BY Ethnicity
UNION ALL SELECT 'DataValueTypeID', DataValueTypeID, avg(TotalEvents), sum(TotalEvents), count(*) FROM fam GROUP BY DataValueTypeID
UNION ALL SELECT 'LocationID', LocationID, avg(TotalEvents), sum(TotalEvents), count(*) FROM fam GROUP BY LocationID
UNION ALL SELECT 'QuestionID', QuestionID, avg(TotalEvents), sum(TotalEvents), count(*) FROM fam GROUP BY QuestionID
"""

STRATUM_SHARE_SQL = "WITH " + FAMILY_CTE + """,
g AS (SELECT LocationID, Sex AS by_value, avg(TotalEvents) AS AvgEvents FROM fam
      WHERE Sex IN ('Male', 'Female') GROUP BY LocationID, Sex HAVING avg(TotalEvents) IS NOT NULL)
SELECT LocationID, by_value, AvgEvents,
       CASE WHEN sum(AvgEvents) OVER (PARTITION BY LocationID) = 0 THEN NULL
            ELSE AvgEvents / sum(AvgEvents) OVER (PARTITION BY LocationID) END AS Share
FROM g
"""

YEARLY_TREND_EXTREME_STATES_SQL = "WITH " + FAMILY_CTE + """,
scores AS (SELECT LocationID, avg(TotalEvents) AS s FROM fam GROUP BY LocationID HAVING avg(TotalEvents) IS NOT NULL),
chosen AS (
  (SELECT 'top' AS grp, LocationID FROM scores ORDER BY round(s, 6) DESC, LocationID LIMIT 5)
  UNION ALL
  (SELECT 'bottom' AS grp, LocationID FROM scores ORDER BY round(s, 6) ASC, LocationID LIMIT 5)
)
SELECT c.grp, f.LocationID, f.StratificationID, f.YearStart AS Year, avg(f.TotalEvents) AS AvgEvents
FROM fam f JOIN chosen c USING (LocationID)
GROUP BY c.grp, f.LocationID, f.StratificationID, f.YearStart
HAVING avg(f.TotalEvents) IS NOT NULL
"""

RANKED_STATE_REPORT_SQL = "WITH " + FAMILY_CTE + """,
scores AS (SELECT TopicID, avg(TotalEvents) AS s FROM fam GROUP BY TopicID HAVING avg(TotalEvents) IS NOT NULL),
topics AS (
  (SELECT TopicID FROM scores ORDER BY round(s, 6) DESC, TopicID LIMIT 5)
  UNION
  (SELECT TopicID FROM scores ORDER BY round(s, 6) ASC, TopicID LIMIT 5)
),
groups AS (
  SELECT QuestionID, StratificationID, LocationID, any_value(TopicID) AS TopicID, avg(TotalEvents) AS AvgEvents
  FROM fam WHERE TopicID IN (SELECT TopicID FROM topics)
  GROUP BY QuestionID, StratificationID, LocationID HAVING avg(TotalEvents) IS NOT NULL
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY QuestionID, StratificationID ORDER BY round(AvgEvents, 6) DESC) AS RankHigh,
            dense_rank() OVER (PARTITION BY QuestionID, StratificationID ORDER BY round(AvgEvents, 6) ASC) AS RankLow
  FROM groups
)
SELECT r.TopicID, td.Topic, r.QuestionID, qd.Question, r.StratificationID, sdim.Sex, sdim.Ethnicity, sdim.Origin,
       r.LocationID, ld.LocationDesc, r.AvgEvents, CAST(RankHigh AS INTEGER) AS RankHigh,
       CAST(RankLow AS INTEGER) AS RankLow
FROM ranked r LEFT JOIN td USING (TopicID) LEFT JOIN qd USING (QuestionID) LEFT JOIN sdim USING (StratificationID)
     LEFT JOIN ld USING (LocationID)
WHERE RankHigh <= 5 OR RankLow <= 5
"""

PAIRED_ALCOHOL_BURDEN_SQL = "WITH " + ENRICHED_CTE + """,
alc AS (
  SELECT *, upper(DataValueTypeID) AS t FROM events
  WHERE StratificationID IN ('B_B_ALL', 'B_M_ALL', 'B_F_ALL', 'H_B_ALL', 'NH_B_BLACK', 'NH_B_MULTI',
                             'NH_B_OTHER', 'NH_B_WHITE')
),
base AS (
  SELECT *, CASE t WHEN 'AGEADJPREV' THEN 'AGEADJMEAN' WHEN 'CRDPREV' THEN 'MEAN' END AS pair
  FROM alc WHERE QuestionID = 'ALC2_2' AND t IN ('AGEADJPREV', 'CRDPREV')
),
triples AS (
  SELECT b.LocationID, b.StratificationID, b.YearStart, b.YearEnd, b.LogID, b.DataValue AS prev,
         i.DataValue AS intensity, f.DataValue AS freq, b.TotalEvents AS people
  FROM base b
  JOIN alc i ON i.QuestionID = 'ALC4_0' AND i.t = b.pair AND i.LocationID = b.LocationID
       AND i.StratificationID = b.StratificationID AND i.YearStart = b.YearStart AND i.YearEnd = b.YearEnd
  JOIN alc f ON f.QuestionID = 'ALC3_0' AND f.t = b.pair AND f.LocationID = b.LocationID
       AND f.StratificationID = b.StratificationID AND f.YearStart = b.YearStart AND f.YearEnd = b.YearEnd
)
SELECT LocationID, StratificationID, YearStart, YearEnd, max(LogID) AS LogID, avg(prev) AS AvgPrevalence,
       avg(intensity) AS AvgIntensity, avg(freq) AS AvgFrequency, avg(people) AS AvgPeople,
       avg(people * intensity) AS AvgDrinks, avg(people * freq) AS AvgEpisodes
FROM triples GROUP BY LocationID, StratificationID, YearStart, YearEnd
"""

POPULATION_STAR_BUILD_SQL = "WITH " + CELLS_CTE + """
SELECT StateID, CAST(Year AS INTEGER) AS Year, CAST(Age AS INTEGER) AS Age,
       CASE Origin WHEN 'Hispanic' THEN 'H' ELSE 'NH' END || '_' || CASE Sex WHEN 'Male' THEN 'M' ELSE 'F' END
         || '_' || upper(substr(Ethnicity, 1, 5)) AS StratificationID,
       Sex, Ethnicity, Origin, CAST(Population AS BIGINT) AS Population
FROM cells
"""

CONFORMED_STRATIFICATION_SQL = "WITH " + FACT_CTE + "," + CELLS_CTE + """
SELECT DISTINCT * FROM (
  SELECT StratificationID, Sex, Ethnicity, Origin FROM sdim
  UNION ALL
  SELECT CASE Origin WHEN 'Hispanic' THEN 'H' ELSE 'NH' END || '_' || CASE Sex WHEN 'Male' THEN 'M' ELSE 'F' END
           || '_' || upper(substr(Ethnicity, 1, 5)), Sex, Ethnicity, Origin FROM cells
)
"""

JOIN_ANNUAL_TOTALS_SQL = "WITH " + CLEAN_FEED_CTE + """,
totals AS (""" + STATE_TOTALS_CLEAN_SQL + """)
SELECT c.YearStart, c.YearEnd, c.LocationID, c.LocationDesc, c.QuestionID, c.DataValueTypeID, c.DataValueUnit,
       c.DataValue, t.Population
FROM clean c JOIN totals t ON t.State = c.LocationDesc AND t.Year = c.YearStart
"""

CORRECT_UNITS_IN_PLACE_SQL = """
SELECT * REPLACE (CASE WHEN DataValueUnit IN ('per 100,000', 'per 100,000 residents') THEN 'cases per 100,000'
                       ELSE DataValueUnit END AS DataValueUnit)
FROM indicator_feed
"""

# Bank features in long form: every double column as (column_name, value).
BANK_LONG_CTE = """
bank_long AS (
  UNPIVOT (SELECT c_id, c_age, prod_nos, casa_td_nos, casa_bal_avg_mth, casa_bal_max_yr, casa_bal_min_yr,
                  dr_cr_ratio_yr, td_bal_avg, td_bal_max, asset_tot_val, prop_pur_price, ut_avg, ut_max, funds_nos,
                  cc_out_bal_avg_mth, cc_txn_amt_max_mth, cc_txn_amt_min_mth, cc_txn_amt_avg_mth, cc_txn_amt_yr,
                  cc_txn_nos_yr, cc_lmt FROM bank_customers)
  ON COLUMNS(* EXCLUDE (c_id)) INTO NAME column_name VALUE value
)
"""

DESCRIBE_NUMERIC_SQL = "WITH " + BANK_LONG_CTE + """
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM bank_long GROUP BY column_name
"""

BOX_STATS_SQL = "WITH " + BANK_LONG_CTE + """,
q AS (SELECT column_name, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.95) AS p95
      FROM bank_long GROUP BY column_name)
SELECT column_name, p5, q1, median, q3, p95, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
"""

IQR_OUTLIERS_SQL = "WITH " + BANK_LONG_CTE + """,
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM bank_long GROUP BY column_name),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT b.c_id, b.column_name, b.value, f.lower_fence, f.upper_fence
FROM bank_long b JOIN f USING (column_name)
WHERE b.value <= f.lower_fence OR b.value >= f.upper_fence
"""

COMPARE_COLUMNS_SQL = """
WITH d AS (SELECT cc_txn_amt_avg_mth - cc_txn_amt_max_mth AS d FROM bank_customers)
SELECT (SELECT count(*) FROM bank_customers) AS n_rows,
       (SELECT count(*) FROM bank_customers WHERE cc_txn_amt_avg_mth > cc_txn_amt_max_mth) AS n_a_greater,
       count(d) AS n, avg(d) AS mean, stddev_samp(d) AS std, min(d) AS min, quantile_cont(d, 0.25) AS p25,
       quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.75) AS p75, max(d) AS max
FROM d
"""

DUPLICATE_REPORT_SQL = """
WITH copies AS (SELECT c_id, count(*) AS k FROM bank_customers GROUP BY ALL)
SELECT c_id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT *, count(*) AS k FROM bank_customers GROUP BY ALL) GROUP BY c_id HAVING sum(k) >= 2
"""

VALIDATE_KEY_SQL = """
SELECT 'bank_customers' AS table_name, CAST(c_id AS VARCHAR) AS key_value,
       CASE WHEN c_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS n_rows
FROM bank_customers GROUP BY c_id HAVING c_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'places', place_code, CASE WHEN place_code IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM places GROUP BY place_code HAVING place_code IS NULL OR count(*) >= 2
UNION ALL
SELECT 'payments', CAST(transaction_id AS VARCHAR), CASE WHEN transaction_id IS NULL THEN 'null' ELSE 'duplicate' END,
       count(*)
FROM payments GROUP BY transaction_id HAVING transaction_id IS NULL OR count(*) >= 2
"""

DISTRIBUTION_STATS_SQL = """
WITH x AS (SELECT user_id, CAST(amount AS DOUBLE) AS a FROM payments),
f AS (SELECT user_id, a, count(*) AS c FROM x GROUP BY user_id, a),
shape AS (SELECT user_id, arg_max(a, c * 1e12 - a) AS mode,
                 -sum((c / sum(c) OVER (PARTITION BY user_id)) * log2(c / sum(c) OVER (PARTITION BY user_id))) AS ent0
          FROM f GROUP BY user_id),
ent AS (SELECT user_id, -sum(p * log2(p)) AS entropy
        FROM (SELECT user_id, c / sum(c) OVER (PARTITION BY user_id) AS p FROM f) GROUP BY user_id),
mo AS (SELECT user_id, arg_max(a, c * 1e12 - a) AS mode FROM f GROUP BY user_id),
m AS (SELECT user_id, count(*) AS n, quantile_cont(a, 0.5) AS median, quantile_cont(a, 0.9) AS p90,
             kurtosis_pop(a) AS g2, var_pop(a) AS v FROM x GROUP BY user_id)
SELECT m.user_id, m.n, m.median, m.p90, mo.mode,
       CASE WHEN m.n >= 4 AND m.v > 0 THEN ((m.n + 1) * m.g2 + 6) * (m.n - 1) / ((m.n - 2) * (m.n - 3)) END AS kurtosis,
       ent.entropy
FROM m JOIN mo USING (user_id) JOIN ent USING (user_id)
"""

FILL_MISSING_FEATURES_SQL = """
SELECT c_id, c_age, prod_nos, coalesce(casa_td_nos, 0) AS casa_td_nos,
       coalesce(casa_bal_avg_mth, 0) AS casa_bal_avg_mth, coalesce(casa_bal_max_yr, 0) AS casa_bal_max_yr,
       coalesce(casa_bal_min_yr, 0) AS casa_bal_min_yr,
       coalesce(dr_cr_ratio_yr, CASE c_seg_encoded WHEN 1 THEN 9000 WHEN 0 THEN 2247 END) AS dr_cr_ratio_yr,
       coalesce(td_bal_avg, 0) AS td_bal_avg, coalesce(td_bal_max, 0) AS td_bal_max, asset_tot_val,
       coalesce(prop_pur_price, CASE coalesce(loan_home_tag, 0) WHEN 1 THEN 120999 WHEN 0 THEN 0 END) AS prop_pur_price,
       coalesce(ut_avg, 0) AS ut_avg, coalesce(ut_max, 0) AS ut_max, coalesce(funds_nos, 0) AS funds_nos,
       coalesce(cc_out_bal_avg_mth, coalesce(cc_txn_amt_avg_mth, 0)) AS cc_out_bal_avg_mth,
       coalesce(cc_txn_amt_max_mth, 0) AS cc_txn_amt_max_mth, coalesce(cc_txn_amt_min_mth, 0) AS cc_txn_amt_min_mth,
       coalesce(cc_txn_amt_avg_mth, 0) AS cc_txn_amt_avg_mth, coalesce(cc_txn_amt_yr, 0) AS cc_txn_amt_yr,
       coalesce(cc_txn_nos_yr, 0) AS cc_txn_nos_yr, coalesce(cc_lmt, 0) AS cc_lmt, c_edu_encoded, c_hse_encoded,
       coalesce(c_pc, 0) AS c_pc, coalesce(c_incm_typ, 0) AS c_incm_typ, c_occ_encoded,
       coalesce(loan_home_tag, 0) AS loan_home_tag, coalesce(loan_auto_tag, 0) AS loan_auto_tag, c_seg_encoded
FROM bank_customers
"""

SHEET_FILE_SET_SQL = r"""
SELECT source_file,
       CASE WHEN rtrim(regexp_extract(source_file, '^([\p{L} ]*)', 1)) = '' THEN 'Unknown'
            ELSE rtrim(regexp_extract(source_file, '^([\p{L} ]*)', 1)) END AS label,
       CASE WHEN source_file LIKE '%\_pop\_by\_sex\_and\_age\_%' ESCAPE '\' THEN 'sex_and_age'
            WHEN source_file LIKE '%\_pop\_by\_sex\_race\_ho\_%' ESCAPE '\' THEN 'sex_race_ho' END AS subject,
       TRY_CAST(regexp_extract(source_file, '.*(\d{4})-(\d{4})', 1) AS INTEGER) AS YearStart,
       TRY_CAST(regexp_extract(source_file, '.*(\d{4})-(\d{4})', 2) AS INTEGER) AS YearEnd,
       count(*) AS n_rows
FROM sheet_cells GROUP BY source_file
"""

_FEED_NAMES = [
    "YearStart", "YearEnd", "LocationAbbr", "LocationDesc", "DataSource", "Topic", "Question", "Response",
    "DataValueUnit", "DataValueType", "DataValue", "DataValueAlt", "DataValueFootnoteSymbol", "DatavalueFootnote",
    "LowConfidenceLimit", "HighConfidenceLimit", "StratificationCategory1", "Stratification1",
    "StratificationCategory2", "Stratification2", "StratificationCategory3", "Stratification3", "GeoLocation",
    "ResponseID", "LocationID", "TopicID", "QuestionID", "DataValueTypeID", "StratificationCategoryID1",
    "StratificationID1", "StratificationCategoryID2", "StratificationID2", "StratificationCategoryID3",
    "StratificationID3",
]
_CLEAN_NAMES = [
    "YearStart", "YearEnd", "LocationID", "LocationDesc", "TopicID", "Topic", "QuestionID", "Question",
    "DataValueUnit", "DataValueTypeID", "DataValueType", "DataValue", "LowConfidenceLimit", "HighConfidenceLimit",
    "Latitude", "Longitude", "AgeStart", "AgeEnd", "Sex", "Ethnicity", "Origin", "StratificationID",
]


def _profile_sql(stage: str, table: str, names: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
        f"count(DISTINCT {c}) AS n_distinct FROM {table}" for c in names)


CLEANING_QUALITY_REPORT_SQL = ("WITH " + CLEAN_FEED_CTE + "\n" + _profile_sql("raw", "indicator_feed", _FEED_NAMES)
                               + "\nUNION ALL\n" + _profile_sql("clean", "clean", _CLEAN_NAMES))

BURDEN_BY_REGION_SQL = "WITH " + FAMILY_CTE + """
SELECT p.region, CAST(f.YearStart AS INTEGER) AS Year, avg(TotalEvents) AS AvgEvents, sum(TotalEvents) AS SumEvents,
       count(*) AS n_rows, count(DISTINCT f.LocationID) AS n_states
FROM fam f LEFT JOIN places p ON p.place_code = f.LocationID
GROUP BY p.region, f.YearStart
"""

POPULATION_COVERAGE_SQL = "WITH " + ENRICHED_CTE + """
SELECT QuestionID, count(*) AS n_rows, count(Population) AS n_with_population,
       count(Population) / count(*) AS share_with_population
FROM enriched GROUP BY QuestionID
"""

# The 21 double features of the bank table, in table order.
_BANK_DOUBLES = [
    "c_age", "prod_nos", "casa_td_nos", "casa_bal_avg_mth", "casa_bal_max_yr", "casa_bal_min_yr",
    "dr_cr_ratio_yr", "td_bal_avg", "td_bal_max", "asset_tot_val", "prop_pur_price", "ut_avg", "ut_max",
    "funds_nos", "cc_out_bal_avg_mth", "cc_txn_amt_max_mth", "cc_txn_amt_min_mth", "cc_txn_amt_avg_mth",
    "cc_txn_amt_yr", "cc_txn_nos_yr", "cc_lmt",
]
_BANK_CODES = ["c_edu_encoded", "c_hse_encoded", "c_pc", "c_incm_typ", "c_occ_encoded", "loan_home_tag",
               "loan_auto_tag"]


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({a}) FILTER (WHERE {both}) > 1e-12 * avg({a} * {a}) FILTER (WHERE {both}) "
            f"AND var_pop({b}) FILTER (WHERE {both}) > 1e-12 * avg({b} * {b}) FILTER (WHERE {both}) "
            f"THEN corr({a}, {b}) FILTER (WHERE {both}) END AS corr FROM bank_customers")


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    _pair_sql(a, b) for i, a in enumerate(_BANK_DOUBLES) for b in _BANK_DOUBLES[i + 1:])

CORRELATED_PAIRS_SQL = "WITH m AS (" + CORRELATION_MATRIX_SQL + """),
top AS (SELECT max(round(corr, 9)) AS mx FROM m)
SELECT col_a, col_b, corr,
       CASE WHEN abs(corr) > 0.9 THEN 'above_0.9' WHEN abs(corr) > 0.8 THEN 'above_0.8' END AS band,
       coalesce(round(corr, 9) = (SELECT mx FROM top), false) AS is_max
FROM m WHERE abs(corr) > 0.8 OR round(corr, 9) = (SELECT mx FROM top)
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(c_age AS DOUBLE) AS x FROM bank_customers WHERE c_age IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS total, count(DISTINCT x) AS k FROM v),
wide AS (
  SELECT b.bin, s.lo + (b.bin - 1) * (s.hi - s.lo) / 10 AS lower, s.lo + b.bin * (s.hi - s.lo) / 10 AS upper,
         (SELECT count(*) FROM v WHERE least(floor((v.x - s.lo) / ((s.hi - s.lo) / 10)) + 1, 10) = b.bin) AS n,
         s.total, (s.hi - s.lo) / 10 AS w
  FROM s, range(1, 11) AS b(bin) WHERE s.k > 10
),
few AS (
  SELECT row_number() OVER (ORDER BY x) AS bin, x AS lower, x AS upper, count(*) AS n
  FROM v, s WHERE s.k <= 10 GROUP BY x
)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper, n, n / (total * w) AS density FROM wide
UNION ALL
SELECT CAST(bin AS INTEGER), lower, upper, n, n / (SELECT total FROM s) FROM few
"""


def _null_pattern_sql(columns: list[str]) -> str:
    nulls = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in columns)
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
             f"count(*) FILTER (WHERE {c} IS NULL AND k = 1) AS n_only_null, "
             f"count(*) FILTER (WHERE {c} IS NULL AND k > 1) AS n_block_null FROM flagged" for c in columns]
    return f"WITH flagged AS (SELECT *, {nulls} AS k FROM bank_customers)\n" + "\nUNION ALL\n".join(parts)


NULL_PATTERNS_SQL = _null_pattern_sql(_BANK_DOUBLES + _BANK_CODES)

_RELEASE_COUNTS = {
    "census_2000s": ["CENSUS2000POP", "ESTIMATESBASE2000"] + [f"POPESTIMATE7{y}" for y in range(2000, 2011)]
                    + ["POPESTIMATE42010"],
    "census_2010s": ["CENSUS2010POP", "ESTIMATESBASE2010"] + [f"POPESTIMATE{y}" for y in range(2010, 2020)],
    "census_2020s": ["ESTIMATESBASE2020"] + [f"POPESTIMATE{y}" for y in range(2020, 2025)],
}


def _subtotal_branch(release: str, column: str, code: str, other: str) -> str:
    return f"""
SELECT * FROM (
  SELECT '{release}' AS release, '{column}' AS column_name, t.STATE, t.SEX, t.ORIGIN, t.RACE, t.AGE,
         CASE WHEN count(p.{code}) FILTER (WHERE p.{code} = 1) > 0 AND count(p.{code}) FILTER (WHERE p.{code} = 2) > 0
              THEN CAST(sum(p.{column}) AS BIGINT) END AS expected,
         CAST(any_value(t.{column}) AS BIGINT) AS actual
  FROM {release} t LEFT JOIN {release} p ON p.STATE = t.STATE AND p.{other} = t.{other} AND p.RACE = t.RACE
       AND p.AGE = t.AGE AND p.{code} IN (1, 2)
  WHERE t.{code} = 0
  GROUP BY t.STATE, t.SEX, t.ORIGIN, t.RACE, t.AGE
) WHERE expected IS DISTINCT FROM actual"""


def _subtotal_sql(release: str, column: str) -> str:
    return (_subtotal_branch(release, column, "SEX", "ORIGIN") + "\nUNION ALL\n"
            + _subtotal_branch(release, column, "ORIGIN", "SEX"))


CENSUS_SUBTOTAL_CHECK_SQL = "\nUNION ALL\n".join(
    _subtotal_sql(r, c) for r, cols in _RELEASE_COUNTS.items() for c in cols)

WAREHOUSE_LOAD_SQL = "WITH " + FACT_CTE + "," + CELLS_CTE + """,
pop_strata AS (
  SELECT DISTINCT CASE Origin WHEN 'Hispanic' THEN 'H' ELSE 'NH' END || '_' || CASE Sex WHEN 'Male' THEN 'M' ELSE 'F' END
           || '_' || upper(substr(Ethnicity, 1, 5)) AS StratificationID, Sex, Ethnicity, Origin
  FROM cells
),
states AS (
  SELECT DISTINCT NAME FROM (SELECT NAME FROM census_2000s UNION ALL SELECT NAME FROM census_2010s
                             UNION ALL SELECT NAME FROM census_2020s)
)
SELECT 'Indicator' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'IndicatorLocation', count(DISTINCT LocationID) FROM clean
UNION ALL SELECT 'Question', count(DISTINCT QuestionID) FROM clean
UNION ALL SELECT 'Topic', count(DISTINCT TopicID) FROM clean
UNION ALL SELECT 'DataValueType', count(DISTINCT DataValueTypeID) FROM clean
UNION ALL SELECT 'IndicatorStratification', count(*) FROM sdim
UNION ALL SELECT 'Population', count(*) FROM cells
UNION ALL SELECT 'PopulationState', count(*) FROM states
UNION ALL SELECT 'PopulationStratification', count(*) FROM pop_strata
UNION ALL SELECT 'Stratification', count(*) FROM (SELECT * FROM sdim UNION SELECT * FROM pop_strata)
"""

# Sheet rows with their label, state and year range (cells are 1-based in DuckDB).
_SHEET_ROWS = r"""
SELECT source_file, row_idx, cells, cells[1] AS label,
  CASE WHEN rtrim(regexp_extract(source_file, '^([\p{L} ]*)', 1)) = '' THEN 'Unknown'
       ELSE rtrim(regexp_extract(source_file, '^([\p{L} ]*)', 1)) END AS State,
  CAST(regexp_extract(source_file, '.*(\d{4})-(\d{4})', 1) AS INTEGER) AS y0,
  CAST(regexp_extract(source_file, '.*(\d{4})-(\d{4})', 2) AS INTEGER) AS y1
FROM sheet_cells
"""

SHEET_POPULATION_BY_SEX_RACE_ORIGIN_SQL = r"""
WITH s AS (""" + _SHEET_ROWS + r""" WHERE source_file LIKE '%\_pop\_by\_sex\_race\_ho\_%' ESCAPE '\'),
m AS (
  SELECT *,
    last_value(CASE WHEN label IN ('BOTH SEXES', 'MALE', 'FEMALE') THEN row_idx END IGNORE NULLS) OVER w AS sex_at,
    last_value(CASE WHEN label IN ('BOTH SEXES', 'MALE', 'FEMALE') THEN label END IGNORE NULLS) OVER w AS sex_label,
    last_value(CASE WHEN label IN ('.TOTAL', '.NOT HISPANIC', '.HISPANIC') THEN row_idx END IGNORE NULLS) OVER w AS org_at,
    last_value(CASE WHEN label IN ('.TOTAL', '.NOT HISPANIC', '.HISPANIC') THEN label END IGNORE NULLS) OVER w AS org_label
  FROM s WINDOW w AS (PARTITION BY source_file ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
data AS (
  SELECT *, unnest(range(y0, y1 + 1)) AS y FROM m
  WHERE label IN ('..White alone', '..Black or African American alone', '..American Indian and Alaska Native alone',
                  '..Asian alone', '..Native Hawaiian and Other Pacific Islander alone', '..Two or More Races')
    AND sex_at IS NOT NULL AND org_at IS NOT NULL AND org_at > sex_at
)
SELECT State,
  CASE sex_label WHEN 'BOTH SEXES' THEN 'Both' WHEN 'MALE' THEN 'Male' ELSE 'Female' END AS Sex,
  CASE org_label WHEN '.TOTAL' THEN 'Both' WHEN '.NOT HISPANIC' THEN 'Not Hispanic' ELSE 'Hispanic' END AS Origin,
  CASE label WHEN '..White alone' THEN 'White' WHEN '..Black or African American alone' THEN 'Black'
             WHEN '..American Indian and Alaska Native alone' THEN 'AIAN' WHEN '..Asian alone' THEN 'Asian'
             WHEN '..Native Hawaiian and Other Pacific Islander alone' THEN 'NHPI' ELSE 'Multiracial' END AS Ethnicity,
  CAST(y AS INTEGER) AS Year,
  TRY_CAST(replace(cells[1 + (CASE y0 WHEN 2010 THEN 3 ELSE 2 END) + (y - y0)], ',', '') AS BIGINT) AS Population
FROM data
"""

SHEET_POPULATION_BY_SEX_AGE_SQL = r"""
WITH s AS (""" + _SHEET_ROWS + r""" WHERE source_file LIKE '%\_pop\_by\_sex\_and\_age\_%' ESCAPE '\'),
b AS (
  SELECT *, trim(regexp_replace(label, '^\.+', '')) AS t,
    last_value(CASE WHEN label IN ('MALE', 'FEMALE') THEN label WHEN label = '.Median age (years)' THEN '-' END
               IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_idx
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS marker
  FROM s
),
aged AS (
  SELECT *,
    CASE WHEN regexp_matches(t, '^(?i:under)\s+(\d+)') THEN 0.0
         WHEN regexp_matches(t, '^(\d+)\s+to\s+(\d+)') THEN CAST(regexp_extract(t, '^(\d+)', 1) AS DOUBLE)
         WHEN regexp_matches(t, '^(\d+)\s*(\+|years?\s+and\s+(over|older))') THEN CAST(regexp_extract(t, '^(\d+)', 1) AS DOUBLE)
         WHEN regexp_matches(t, '^(\d+)$') THEN CAST(t AS DOUBLE) END AS AgeStart,
    CASE WHEN regexp_matches(t, '^(?i:under)\s+(\d+)') THEN CAST(regexp_extract(t, '(\d+)', 1) AS DOUBLE) - 1
         WHEN regexp_matches(t, '^(\d+)\s+to\s+(\d+)') THEN CAST(regexp_extract(t, 'to\s+(\d+)', 1) AS DOUBLE)
         WHEN regexp_matches(t, '^(\d+)\s*(\+|years?\s+and\s+(over|older))') THEN 'Infinity'::DOUBLE
         WHEN regexp_matches(t, '^(\d+)$') THEN CAST(t AS DOUBLE) END AS AgeEnd
  FROM b
),
sectioned AS (
  SELECT State, CASE marker WHEN 'MALE' THEN 'Male' ELSE 'Female' END AS Sex, AgeStart, AgeEnd, cells, y0,
         unnest(range(y0, y1 + 1)) AS y
  FROM aged WHERE y0 = 2000 AND marker IN ('MALE', 'FEMALE') AND AgeStart IS NOT NULL
),
alternating AS (
  SELECT State, sx.Sex, AgeStart, AgeEnd, cells, y0, sx.off + (CASE y0 WHEN 2010 THEN 8 ELSE 5 END) AS m,
         unnest(range(y0, y1 + 1)) AS y
  FROM aged, (VALUES ('Male', 0), ('Female', 1)) AS sx(Sex, off)
  WHERE y0 <> 2000 AND AgeStart IS NOT NULL
)
SELECT State, Sex, AgeStart, AgeEnd, CAST(y AS INTEGER) AS Year,
       TRY_CAST(replace(cells[1 + 2 + (y - y0)], ',', '') AS BIGINT) AS Population
FROM sectioned
UNION ALL
SELECT State, Sex, AgeStart, AgeEnd, CAST(y AS INTEGER),
       TRY_CAST(replace(cells[1 + m + 3 * (y - y0)], ',', '') AS BIGINT)
FROM alternating
"""

_WOE_FEATURES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _BANK_DOUBLES + _BANK_CODES)

WOE_IV_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT c_seg_encoded, {_WOE_FEATURES} FROM bank_customers)
  ON COLUMNS(* EXCLUDE (c_seg_encoded)) INTO NAME feature VALUE value
),
info AS (
  SELECT feature, count(DISTINCT value) AS k,
         count(*) FILTER (WHERE c_seg_encoded = 1) AS ev_total, count(*) FILTER (WHERE c_seg_encoded <> 1) AS nev_total,
         list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges
  FROM long GROUP BY feature
),
binned AS (
  SELECT l.feature, greatest(1, len(list_filter(i.edges, lambda e: e < l.value))) AS bin, l.c_seg_encoded
  FROM long l JOIN info i USING (feature) WHERE i.k > 10
),
counts AS (
  SELECT feature, bin, count(*) FILTER (WHERE c_seg_encoded = 1) AS events,
         count(*) FILTER (WHERE c_seg_encoded <> 1) AS non_events
  FROM binned GROUP BY feature, bin
),
all_bins AS (
  SELECT feature, unnest(range(1, greatest(len(edges) - 1, 1) + 1)) AS bin, edges, ev_total, nev_total
  FROM info WHERE k > 10
),
cut AS (
  SELECT a.feature, a.bin, a.edges[a.bin] AS lower, coalesce(a.edges[a.bin + 1], a.edges[a.bin]) AS upper,
         coalesce(c.events, 0) AS events, coalesce(c.non_events, 0) AS non_events, a.ev_total, a.nev_total
  FROM all_bins a LEFT JOIN counts c USING (feature, bin)
),
few_values AS (
  SELECT l.feature, l.value, count(*) FILTER (WHERE l.c_seg_encoded = 1) AS events,
         count(*) FILTER (WHERE l.c_seg_encoded <> 1) AS non_events
  FROM long l JOIN info i USING (feature) WHERE i.k <= 10 GROUP BY l.feature, l.value
),
few AS (
  SELECT f.feature, row_number() OVER (PARTITION BY f.feature ORDER BY f.value) AS bin, f.value AS lower,
         f.value AS upper, f.events, f.non_events, i.ev_total, i.nev_total
  FROM few_values f JOIN info i USING (feature)
),
scored AS (
  SELECT *, greatest(events, 0.5) / ev_total AS e, greatest(non_events, 0.5) / nev_total AS n
  FROM (SELECT * FROM cut UNION ALL SELECT * FROM few)
)
SELECT feature, CAST(bin AS INTEGER) AS bin, lower, upper, CAST(events AS BIGINT) AS events,
       CAST(non_events AS BIGINT) AS non_events, ln(e / n) AS woe,
       sum(ln(e / n) * (e - n)) OVER (PARTITION BY feature) AS iv
FROM scored
"""

_INVENTORY_TABLES = ["indicator_feed", "census_2000s", "census_2010s", "census_2020s", "places", "state_totals",
                     "sheet_cells", "source_pages", "feed_archives", "bank_customers", "payments", "diagnoses"]

TABLE_INVENTORY_SQL = """
WITH cols AS (
  SELECT table_name, column_index,
         column_name || ':' || CASE
           WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'BIGINT' THEN 'bigint'
           WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'VARCHAR' THEN 'string'
           WHEN data_type = 'DATE' THEN 'date' WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
           WHEN data_type = 'BLOB' THEN 'binary' WHEN data_type = 'VARCHAR[]' THEN 'array<string>'
           WHEN data_type LIKE 'DECIMAL%' THEN lower(replace(data_type, ' ', ''))
           ELSE lower(data_type) END AS typed
  FROM duckdb_columns() WHERE table_name IN (""" + ", ".join(f"'{t}'" for t in _INVENTORY_TABLES) + """)
),
described AS (
  SELECT table_name, CAST(count(*) AS INTEGER) AS n_columns, string_agg(typed, ', ' ORDER BY column_index) AS columns
  FROM cols GROUP BY table_name
),
counts AS (""" + "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}"
                                      for t in _INVENTORY_TABLES) + """)
SELECT c.table_name, c.n_rows, d.n_columns, d.columns FROM counts c JOIN described d USING (table_name)
"""

# Each cell counts under its own label and under the wildcard of each column.
POPULATION_ROLLUP_SQL = "WITH " + CELLS_CTE + """
SELECT StateID, CAST(Year AS INTEGER) AS Year, CAST(Age AS INTEGER) AS Age, s AS Sex, e AS Ethnicity, o AS Origin,
       CAST(sum(Population) AS BIGINT) AS Population
FROM (SELECT *, unnest([Sex, 'Both']) AS s FROM
      (SELECT *, unnest([Ethnicity, 'All']) AS e FROM
       (SELECT *, unnest([Origin, 'Both']) AS o FROM cells)))
WHERE s IS NOT NULL AND e IS NOT NULL AND o IS NOT NULL
GROUP BY ALL
"""

STATE_TRENDS_SQL = "WITH " + ENRICHED_CTE + """,
yearly AS (
  SELECT QuestionID, upper(DataValueTypeID) AS DataValueTypeID, StratificationID, LocationID, YearStart AS y,
         avg(TotalEvents) AS v
  FROM events WHERE YearStart = YearEnd AND TotalEvents IS NOT NULL GROUP BY ALL)
SELECT QuestionID, DataValueTypeID, StratificationID, LocationID, CAST(count(*) AS INTEGER) AS n_years,
       CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year, avg(v) AS avg_events,
       round(regr_slope(v, y), 4) AS yearly_change
FROM yearly GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

STATE_RANK_RANGES_SQL = "WITH " + CLEAN_FEED_CTE + """,
states AS (
  SELECT QuestionID, upper(DataValueTypeID) AS DataValueTypeID, DataValueUnit, StratificationID, YearStart, YearEnd,
         LocationID, round(avg(DataValue), 6) AS value, min(LowConfidenceLimit) AS low, max(HighConfidenceLimit) AS high
  FROM clean
  WHERE StratificationID IS NOT NULL AND isfinite(DataValue) AND isfinite(LowConfidenceLimit)
    AND isfinite(HighConfidenceLimit) AND DataValue BETWEEN LowConfidenceLimit AND HighConfidenceLimit
  GROUP BY ALL)
SELECT a.*, count(*)::INT AS n_states, (1 + count(*) FILTER (b.value > a.value))::INT AS state_rank,
       (1 + count(*) FILTER (b.low > a.high))::INT AS best_rank,
       (count(*) - count(*) FILTER (b.high < a.low))::INT AS worst_rank
FROM states a JOIN states b USING (QuestionID, DataValueTypeID, DataValueUnit, StratificationID, YearStart, YearEnd)
GROUP BY ALL
"""

GROUP_DISPARITIES_SQL = "WITH " + CLEAN_FEED_CTE + """,
groups AS (
  SELECT CASE WHEN Sex IN ('Male', 'Female') THEN 'sex'
              WHEN Sex = 'Both' AND (Ethnicity <> 'All' OR Origin <> 'Both') THEN 'ethnicity' END AS comparison,
         QuestionID, upper(DataValueTypeID) AS DataValueTypeID, DataValueUnit, LocationID, YearStart, YearEnd,
         StratificationID, round(avg(DataValue), 6) AS value
  FROM clean WHERE StratificationID IS NOT NULL AND isfinite(DataValue) GROUP BY ALL)
SELECT comparison, QuestionID, DataValueTypeID, DataValueUnit, LocationID, YearStart, YearEnd, count(*)::INT AS n_groups,
       first(StratificationID ORDER BY value DESC, StratificationID) AS high_group,
       first(StratificationID ORDER BY value, StratificationID) AS low_group,
       max(value) - min(value) AS gap, CASE WHEN min(value) > 0 THEN max(value) / min(value) END AS ratio
FROM groups WHERE comparison IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""
