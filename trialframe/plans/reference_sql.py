"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each constant is a complete query over the input tables registered as views
under their own names (``raw_studies``, ``raw_pages``). The statements share
no code with the Spark jobs: they read the JSON text with DuckDB's own JSON
functions and serve as an independent check of the Spark results.
"""

from __future__ import annotations

PS = "$.protocolSection"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _clean(x: str) -> str:
    return f"nullif({_trim(x)}, '')"


def _code(x: str) -> str:
    return f"upper({_clean(x)})"


def _str(doc: str, path: str) -> str:
    """The value at path when it is a JSON string, else NULL."""
    return f"(CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END)"


def _date(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}') THEN try_strptime({t} || '-01', '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({t}, '\\d{{4}}') THEN try_strptime({t} || '-01-01', '%Y-%m-%d')::DATE END)"
    )


def _precision(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN {_date(x)} IS NULL THEN NULL "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN 'day' "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}') THEN 'month' ELSE 'year' END)"
    )


# Current snapshot per study: newest parsed update date (unknown last), newest run, largest record id.
CURRENT = f"""
dated AS (SELECT *, {_date('source_updated_at')} AS update_date FROM raw_studies),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY nct_id ORDER BY update_date DESC NULLS LAST, ingestion_run_id DESC, record_id DESC) AS rn
  FROM dated),
cur AS (
  SELECT nct_id, record_id, ingestion_run_id, source_updated_at, update_date, source_payload::JSON AS p
  FROM ranked WHERE rn = 1)"""

SILVER = f"""
silver AS (
  SELECT nct_id, record_id,
    {_clean(_str('p', PS + '.identificationModule.briefTitle'))} AS brief_title,
    {_code(_str('p', PS + '.statusModule.overallStatus'))} AS overall_status,
    {_code(_str('p', PS + '.designModule.studyType'))} AS study_type,
    {_date(_str('p', PS + '.statusModule.startDateStruct.date'))} AS start_date,
    {_precision(_str('p', PS + '.statusModule.startDateStruct.date'))} AS start_precision,
    {_date(_str('p', PS + '.statusModule.primaryCompletionDateStruct.date'))} AS primary_completion_date,
    {_date(_str('p', PS + '.statusModule.completionDateStruct.date'))} AS completion_date,
    {_precision(_str('p', PS + '.statusModule.completionDateStruct.date'))} AS completion_precision,
    {_date(_str('p', PS + '.statusModule.statusVerifiedDate'))} AS verified_date,
    update_date AS last_update_date,
    {_clean(_str('p', PS + '.sponsorCollaboratorsModule.leadSponsor.name'))} AS lead_sponsor_name,
    {_code(_str('p', PS + '.sponsorCollaboratorsModule.leadSponsor.class'))} AS lead_sponsor_class,
    CASE WHEN json_type(p, '{PS}.designModule.enrollmentInfo.count') IN ('BIGINT', 'UBIGINT')
      THEN json_extract(p, '{PS}.designModule.enrollmentInfo.count')::BIGINT END AS enrollment,
    CASE WHEN json_type(p, '$.hasResults') = 'BOOLEAN' THEN json_extract(p, '$.hasResults')::BOOLEAN END AS has_results
  FROM cur)"""


def _elements(name: str, path: str) -> str:
    """(nct_id, ordinal, e) for each element of the array at path in the current payloads."""
    return f"""
{name} AS (
  SELECT nct_id, i + 1 AS ordinal, json_extract(p, '{path}[' || i || ']') AS e
  FROM cur, range(CASE WHEN json_type(p, '{path}') = 'ARRAY' THEN json_array_length(p, '{path}')::BIGINT ELSE 0 END) t(i))"""


CHILDREN = (
    _elements("phase_el", PS + ".designModule.phases")
    + ","
    + _elements("condition_el", PS + ".conditionsModule.conditions")
    + ","
    + _elements("keyword_el", PS + ".conditionsModule.keywords")
    + ","
    + _elements("intervention_el", PS + ".armsInterventionsModule.interventions")
    + ","
    + _elements("location_el", PS + ".contactsLocationsModule.locations")
    + ","
    + _elements("collaborator_el", PS + ".sponsorCollaboratorsModule.collaborators")
    + f""",
phases AS (SELECT nct_id, ordinal, {_code(_str('e', '$'))} AS phase FROM phase_el WHERE {_code(_str('e', '$'))} IS NOT NULL),
conditions AS (SELECT nct_id, ordinal, {_clean(_str('e', '$'))} AS condition FROM condition_el
  WHERE {_clean(_str('e', '$'))} IS NOT NULL),
keywords AS (SELECT nct_id, ordinal, {_clean(_str('e', '$'))} AS keyword FROM keyword_el
  WHERE {_clean(_str('e', '$'))} IS NOT NULL),
interventions AS (SELECT nct_id, ordinal, {_code(_str('e', '$.type'))} AS intervention_type,
  {_clean(_str('e', '$.name'))} AS intervention_name FROM intervention_el WHERE json_type(e) = 'OBJECT'),
locations AS (SELECT nct_id, ordinal, {_clean(_str('e', '$.facility'))} AS facility, {_clean(_str('e', '$.city'))} AS city,
  {_clean(_str('e', '$.country'))} AS country FROM location_el WHERE json_type(e) = 'OBJECT'),
sponsors AS (
  SELECT nct_id, 'lead' AS role, 0 AS ordinal,
    {_clean(_str('p', PS + '.sponsorCollaboratorsModule.leadSponsor.name'))} AS sponsor_name,
    {_code(_str('p', PS + '.sponsorCollaboratorsModule.leadSponsor.class'))} AS sponsor_class
  FROM cur WHERE json_type(p, '{PS}.sponsorCollaboratorsModule.leadSponsor') = 'OBJECT'
  UNION ALL
  SELECT nct_id, 'collaborator', ordinal, {_clean(_str('e', '$.name'))}, {_code(_str('e', '$.class'))}
  FROM collaborator_el WHERE json_type(e) = 'OBJECT')"""
)

BASE = f"WITH {CURRENT},{SILVER},{CHILDREN}"
ACTIVE = "('RECRUITING', 'NOT_YET_RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING')"

CURRENT_STUDIES = f"""WITH {CURRENT}
SELECT nct_id, record_id, ingestion_run_id, source_updated_at, update_date FROM cur"""

SILVER_STUDIES = f"{BASE}\nSELECT * FROM silver"
STUDY_PHASES = f"{BASE}\nSELECT * FROM phases"
STUDY_CONDITIONS = f"{BASE}\nSELECT * FROM conditions"
STUDY_KEYWORDS = f"{BASE}\nSELECT * FROM keywords"
STUDY_INTERVENTIONS = f"{BASE}\nSELECT * FROM interventions"
STUDY_LOCATIONS = f"{BASE}\nSELECT * FROM locations"
STUDY_SPONSORS = f"{BASE}\nSELECT * FROM sponsors"

RECRUITING_COUNT = f"""{BASE}
SELECT 'lymphoma' AS term, count(DISTINCT s.nct_id)::BIGINT AS recruiting_studies
FROM silver s JOIN conditions c ON c.nct_id = s.nct_id
WHERE s.overall_status = 'RECRUITING' AND contains(lower(c.condition), 'lymphoma')"""

_LABELS = """
labels AS (
  SELECT s.nct_id, coalesce(string_agg(DISTINCT ph.phase, '/' ORDER BY ph.phase), 'NOT_REPORTED') AS phase_label
  FROM silver s LEFT JOIN phases ph ON ph.nct_id = s.nct_id GROUP BY s.nct_id)"""

PHASE_DISTRIBUTION = f"""{BASE},{_LABELS}
SELECT phase_label, count(*)::BIGINT AS studies, count(*) / sum(count(*)) OVER () AS share
FROM labels GROUP BY phase_label"""

ACTIVE_BY_COUNTRY = f"""{BASE},
counts AS (
  SELECT upper(l.country) AS country, count(DISTINCT s.nct_id)::BIGINT AS active_studies
  FROM silver s JOIN locations l ON l.nct_id = s.nct_id
  WHERE s.overall_status IN {ACTIVE} AND l.country IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY active_studies DESC, country)::INTEGER AS rank, country, active_studies FROM counts)
WHERE rank <= 10"""

TOP_SPONSORS = f"""{BASE},
counts AS (SELECT lead_sponsor_name AS sponsor_name, count(*)::BIGINT AS studies FROM silver
  WHERE lead_sponsor_name IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY studies DESC, sponsor_name COLLATE "C")::INTEGER AS rank, sponsor_name, studies
  FROM counts) WHERE rank <= 10"""

INTERVENTION_TYPES = f"""{BASE}
SELECT intervention_type, count(DISTINCT nct_id)::BIGINT AS studies FROM interventions
WHERE intervention_type IS NOT NULL GROUP BY 1"""

_DURATIONS = """
durations AS (
  SELECT nct_id, (completion_date - start_date) AS days FROM silver
  WHERE completion_date IS NOT NULL AND start_date IS NOT NULL AND completion_date >= start_date)"""

TRIAL_DURATION = f"""{BASE},{_DURATIONS}
SELECT count(*)::BIGINT AS studies, avg(days)::DOUBLE AS mean_days,
  quantile_cont(days, 0.25)::DOUBLE AS p25_days, quantile_cont(days, 0.5)::DOUBLE AS median_days,
  quantile_cont(days, 0.75)::DOUBLE AS p75_days
FROM durations"""

DURATION_BY_PHASE = f"""{BASE},{_DURATIONS},{_LABELS}
SELECT l.phase_label, count(*)::BIGINT AS studies, avg(d.days)::DOUBLE AS mean_days,
  quantile_cont(d.days, 0.5)::DOUBLE AS median_days
FROM durations d JOIN labels l ON l.nct_id = d.nct_id GROUP BY 1"""

STALE_STUDIES = f"""{BASE}
SELECT nct_id, last_update_date, (DATE '2026-12-01' - last_update_date)::INTEGER AS days_since_update,
  CASE WHEN last_update_date IS NULL THEN 'unknown' ELSE 'stale' END AS state
FROM silver
WHERE last_update_date IS NULL OR DATE '2026-12-01' - last_update_date > 365"""

_PET_CT = r"\bPET\s*[/-]?\s*CT\b"
_PET = r"\bPET\b|(?i:positron emission tomography)"
_MRI = r"\bMRI\b|(?i:magnetic resonance)"
_OTHER = r"\b(CT|SPECT)\b|(?i:computed tomography|ultrasound|scintigraphy)"

_IMAGING = f"""
kw_text AS (SELECT nct_id, string_agg({_str('e', '$')}, ' | ' ORDER BY ordinal) AS t FROM keyword_el
  WHERE {_str('e', '$')} IS NOT NULL GROUP BY nct_id),
iv_text AS (SELECT nct_id, string_agg({_str('e', '$.name')}, ' | ' ORDER BY ordinal) AS t FROM intervention_el
  WHERE {_str('e', '$.name')} IS NOT NULL GROUP BY nct_id),
texts AS (
  SELECT c.nct_id, concat_ws(' | ', {_str('c.p', PS + '.identificationModule.briefTitle')}, k.t, i.t) AS text
  FROM cur c LEFT JOIN kw_text k ON k.nct_id = c.nct_id LEFT JOIN iv_text i ON i.nct_id = c.nct_id),
flags AS (
  SELECT nct_id,
    regexp_matches(text, '{_PET_CT}') AS pet_ct,
    regexp_matches(regexp_replace(text, '{_PET_CT}', ' ', 'g'), '{_PET}') AS pet,
    regexp_matches(regexp_replace(text, '{_PET_CT}', ' ', 'g'), '{_MRI}') AS mri,
    regexp_matches(regexp_replace(text, '{_PET_CT}', ' ', 'g'), '{_OTHER}') AS other
  FROM texts)"""

IMAGING_USAGE = f"""{BASE},{_IMAGING}
SELECT 'PET/CT' AS modality, count(*) FILTER (WHERE pet_ct)::BIGINT AS studies FROM flags
UNION ALL SELECT 'PET', count(*) FILTER (WHERE pet)::BIGINT FROM flags
UNION ALL SELECT 'MRI', count(*) FILTER (WHERE mri)::BIGINT FROM flags
UNION ALL SELECT 'OTHER', count(*) FILTER (WHERE other)::BIGINT FROM flags
UNION ALL SELECT 'ANY', count(*) FILTER (WHERE pet_ct OR pet OR mri OR other)::BIGINT FROM flags"""

IMAGING_COHORT = f"""{BASE},{_IMAGING}
SELECT nct_id, pet_ct, pet, mri, other FROM flags WHERE pet_ct OR pet OR mri OR other"""

TRIAL_TRENDS = f"""{BASE},
counts AS (SELECT year(start_date)::INTEGER AS start_year, overall_status, count(*)::BIGINT AS studies
  FROM silver WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT start_year, overall_status, studies,
  studies - lag(studies) OVER (PARTITION BY overall_status ORDER BY start_year) AS change
FROM counts"""

RECRUITING_BY_COUNTRY = f"""{BASE},
hits AS (SELECT DISTINCT s.nct_id FROM silver s JOIN conditions c ON c.nct_id = s.nct_id
  WHERE s.overall_status = 'RECRUITING' AND contains(lower(c.condition), 'lymphoma'))
SELECT upper(l.country) AS country, count(DISTINCT h.nct_id)::BIGINT AS studies
FROM hits h JOIN locations l ON l.nct_id = h.nct_id WHERE l.country IS NOT NULL GROUP BY 1"""

CONDITION_COOCCURRENCE = f"""{BASE},
lowered AS (SELECT DISTINCT nct_id, lower(condition) AS c FROM conditions)
SELECT a.c AS condition_a, b.c AS condition_b, count(*)::BIGINT AS studies
FROM lowered a JOIN lowered b ON a.nct_id = b.nct_id AND a.c < b.c GROUP BY 1, 2"""

RESULTS_REPORTING_RATE = f"""{BASE}
SELECT lead_sponsor_class, count(*)::BIGINT AS completed,
  count(*) FILTER (WHERE has_results)::BIGINT AS with_results,
  (count(*) FILTER (WHERE has_results) / count(*))::DOUBLE AS rate
FROM silver WHERE overall_status = 'COMPLETED' GROUP BY 1"""

SPONSOR_PORTFOLIO = f"""{BASE}
SELECT lead_sponsor_name AS sponsor_name, count(*)::BIGINT AS studies,
  count(*) FILTER (WHERE overall_status IN {ACTIVE})::BIGINT AS active,
  count(*) FILTER (WHERE overall_status = 'COMPLETED')::BIGINT AS completed,
  count(*) FILTER (WHERE overall_status IN ('TERMINATED', 'SUSPENDED', 'WITHDRAWN'))::BIGINT AS terminated,
  count(*) FILTER (WHERE has_results)::BIGINT AS with_results
FROM silver WHERE lead_sponsor_name IS NOT NULL GROUP BY 1"""

OVERDUE_STUDIES = f"""{BASE}
SELECT nct_id, overall_status, completion_date, (DATE '2026-12-01' - completion_date)::INTEGER AS days_overdue
FROM silver WHERE overall_status IN {ACTIVE} AND completion_date < DATE '2026-12-01'"""

STUDIES_AS_OF = f"""WITH
dated AS (SELECT *, {_date('source_updated_at')} AS update_date FROM raw_studies
  WHERE ingestion_run_id <= '20250102T040000Z'),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY nct_id ORDER BY update_date DESC NULLS LAST, ingestion_run_id DESC, record_id DESC) AS rn
  FROM dated)
SELECT nct_id, record_id, ingestion_run_id, source_updated_at FROM ranked WHERE rn = 1"""

QUALITY_REPORT = f"""{BASE},
checks AS (
  SELECT
    count(*) FILTER (WHERE s.nct_id IS NULL) AS id_not_null,
    count(*) FILTER (WHERE NOT regexp_full_match(s.nct_id, 'NCT[0-9]{{8}}')) AS id_pattern,
    count(*) FILTER (WHERE s.overall_status IS NULL OR s.overall_status NOT IN {ACTIVE[:-1]}, 'SUSPENDED',
      'TERMINATED', 'COMPLETED', 'WITHDRAWN', 'UNKNOWN')) AS status_accepted,
    count(*) FILTER (WHERE {_clean(_str('c.p', PS + '.statusModule.startDateStruct.date'))} IS NOT NULL
      AND s.start_date IS NULL) AS start_parsable,
    count(*) FILTER (WHERE {_clean(_str('c.p', PS + '.statusModule.completionDateStruct.date'))} IS NOT NULL
      AND s.completion_date IS NULL) AS completion_parsable,
    count(*) FILTER (WHERE {_clean('c.source_updated_at')} IS NOT NULL AND s.last_update_date IS NULL) AS update_parsable,
    count(*) FILTER (WHERE s.completion_date < s.start_date) AS completion_after_start,
    count(*) - count(DISTINCT s.nct_id) AS id_unique
  FROM silver s JOIN cur c ON c.nct_id = s.nct_id),
kids AS (
  SELECT nct_id FROM phases UNION ALL SELECT nct_id FROM conditions UNION ALL SELECT nct_id FROM keywords
  UNION ALL SELECT nct_id FROM sponsors UNION ALL SELECT nct_id FROM interventions UNION ALL SELECT nct_id FROM locations),
orphans AS (SELECT count(*) AS child_has_parent FROM kids WHERE nct_id NOT IN (SELECT nct_id FROM silver))
SELECT rule, violations::BIGINT AS violations FROM (
  UNPIVOT (SELECT * FROM checks, orphans) ON COLUMNS(*) INTO NAME rule VALUE violations)"""

FRESHNESS = f"""WITH
dated AS (SELECT *, {_date('source_updated_at')} AS update_date FROM raw_studies),
runs AS (SELECT ingestion_run_id AS run_id, count(*)::BIGINT AS rows, min(extracted_at) AS loaded_at,
  max(update_date) AS newest_update FROM dated GROUP BY 1)
SELECT run_id, rows, loaded_at, newest_update,
  (DATE '2026-12-01' - CAST(timezone('UTC', loaded_at) AS DATE))::INTEGER AS age_days,
  (DATE '2026-12-01' - CAST(timezone('UTC', loaded_at) AS DATE)) <= 30 AS passed
FROM runs"""

UPDATE_CADENCE = f"""WITH
dated AS (SELECT nct_id, {_date('source_updated_at')} AS d FROM raw_studies),
per AS (SELECT nct_id, count(DISTINCT d)::BIGINT AS updates, min(d) AS first_update, max(d) AS last_update
  FROM dated WHERE d IS NOT NULL GROUP BY 1)
SELECT nct_id, updates, first_update, last_update,
  CASE WHEN updates > 1 THEN (last_update - first_update) / (updates - 1) END::DOUBLE AS mean_gap_days
FROM per"""

LATE_SNAPSHOTS = f"""WITH
dated AS (SELECT record_id, nct_id, ingestion_run_id, {_date('source_updated_at')} AS update_date FROM raw_studies),
runs AS (SELECT *, max(update_date) OVER (PARTITION BY nct_id ORDER BY ingestion_run_id, record_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM dated)
SELECT record_id, nct_id, ingestion_run_id, update_date, newest_before FROM runs WHERE update_date < newest_before"""

STATUS_TRANSITIONS = f"""WITH
st AS (SELECT nct_id, ingestion_run_id, record_id,
  {_code(_str('source_payload::JSON', PS + '.statusModule.overallStatus'))} AS status FROM raw_studies),
seq AS (SELECT *, lag(status) OVER (PARTITION BY nct_id ORDER BY ingestion_run_id, record_id) AS prev
  FROM st WHERE status IS NOT NULL)
SELECT prev AS from_status, status AS to_status, count(*)::BIGINT AS transitions, count(DISTINCT nct_id)::BIGINT AS studies
FROM seq WHERE prev IS NOT NULL AND prev <> status GROUP BY 1, 2"""

CHECK_BRONZE = f"""WITH
c AS (SELECT
  count(*) FILTER (WHERE record_id IS NULL) AS record_id_not_null,
  count(*) FILTER (WHERE nct_id IS NULL) AS nct_id_not_null,
  count(*) FILTER (WHERE source_payload IS NULL) AS payload_not_null,
  count(*) FILTER (WHERE extracted_at IS NULL) AS extracted_at_not_null,
  count(*) FILTER (WHERE ingestion_run_id IS NULL) AS run_id_not_null,
  count(*) FILTER (WHERE source_payload IS NOT NULL AND NOT (json_valid(source_payload)
    AND json_type(source_payload) = 'OBJECT')) AS payload_is_object,
  count(*) FILTER (WHERE NOT coalesce(nct_id = {_str('source_payload', PS + '.identificationModule.nctId')}, false))
    AS id_matches_payload,
  count(*) - count(DISTINCT record_id) AS record_id_unique,
  count(*) - count(DISTINCT (nct_id, ingestion_run_id)) AS study_run_unique
FROM raw_studies)
SELECT rule, violations::BIGINT AS violations FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations)"""

# Landed pages: one copy per page_id, validity, and one row per study of a usable page.
PAGES = f"""
pages AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM (
  SELECT DISTINCT ON (page_id) * FROM raw_pages ORDER BY page_id)),
checked AS (
  SELECT *, CASE
    WHEN http_status <> 200 THEN 'http_error'
    WHEN doc IS NULL THEN 'invalid_json'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(doc, '$.studies') NOT IN ('ARRAY', 'NULL') THEN 'bad_studies' END AS reason
  FROM pages),
studies AS (
  SELECT run_id, page_id, term, i + 1 AS position, json_extract(doc, '$.studies[' || i || ']') AS s
  FROM (SELECT * FROM checked WHERE reason IS NULL),
    range(CASE WHEN json_type(doc, '$.studies') = 'ARRAY' THEN json_array_length(doc, '$.studies')::BIGINT ELSE 0 END) t(i)),
keyed AS (
  SELECT run_id, page_id, position, {_str('s', PS + '.identificationModule.nctId')} AS nct_id, s FROM studies),
firsts AS (
  SELECT run_id, nct_id, min(page_id || '#' || lpad(position::VARCHAR, 10, '0')) AS first_key, count(*) AS copies
  FROM keyed WHERE nct_id IS NOT NULL AND nct_id <> '' GROUP BY 1, 2),
outcomes AS (
  SELECT k.run_id, k.page_id, k.position,
    CASE WHEN k.nct_id IS NULL OR k.nct_id = '' THEN NULL ELSE k.nct_id END AS nct_id,
    CASE
      WHEN k.nct_id IS NULL OR k.nct_id = '' THEN 'missing_id'
      WHEN EXISTS (SELECT 1 FROM raw_studies r WHERE r.nct_id = k.nct_id AND r.ingestion_run_id = k.run_id) THEN 'duplicate'
      WHEN k.page_id || '#' || lpad(k.position::VARCHAR, 10, '0') = f.first_key THEN 'inserted'
      ELSE 'duplicate' END AS outcome
  FROM keyed k LEFT JOIN firsts f ON f.run_id = k.run_id AND f.nct_id = k.nct_id)"""

SCAN_PAGES = f"""WITH {PAGES}
SELECT page_id, run_id, http_status, doc IS NOT NULL AS parsed,
  coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
  CASE WHEN json_type(doc) = 'OBJECT' THEN
    (CASE WHEN json_type(doc, '$.studies') = 'ARRAY' THEN json_array_length(doc, '$.studies') ELSE 0 END)::INTEGER END
    AS studies
FROM pages"""

PAGE_QUARANTINE = f"""WITH {PAGES}
SELECT page_id, run_id, term, reason FROM checked WHERE reason IS NOT NULL"""

REQUIRE_ID = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id, coalesce(nct_id <> '', false) AS kept FROM keyed"""

DEDUPE_IN_RUN = f"""WITH {PAGES}
SELECT f.run_id, f.nct_id, k.page_id, k.position::INTEGER AS position, f.copies::BIGINT AS copies
FROM firsts f JOIN keyed k ON k.run_id = f.run_id AND k.nct_id = f.nct_id
  AND k.page_id || '#' || lpad(k.position::VARCHAR, 10, '0') = f.first_key"""

SKIP_LOADED = f"""WITH {PAGES}
SELECT run_id, nct_id, page_id, position::INTEGER AS position FROM outcomes WHERE outcome = 'inserted'"""

LOAD_OUTCOMES = f"""WITH {PAGES}
SELECT run_id, page_id, position::INTEGER AS position, nct_id, outcome FROM outcomes"""

LOAD_BRONZE = f"""WITH {PAGES},
page_counts AS (SELECT run_id, count(*)::BIGINT AS pages, count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected_pages
  FROM checked GROUP BY 1),
study_counts AS (SELECT run_id, count(*) AS found, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
  count(*) FILTER (WHERE outcome = 'missing_id') AS missing_id, count(*) FILTER (WHERE outcome = 'duplicate') AS duplicate
  FROM outcomes GROUP BY 1)
SELECT p.run_id, p.pages, p.rejected_pages, coalesce(s.found, 0)::BIGINT AS found,
  coalesce(s.inserted, 0)::BIGINT AS inserted, coalesce(s.missing_id, 0)::BIGINT AS missing_id,
  coalesce(s.duplicate, 0)::BIGINT AS duplicate
FROM page_counts p LEFT JOIN study_counts s ON s.run_id = p.run_id"""

COUNT_STUDIES = f"""WITH {PAGES}
SELECT run_id, count(*)::BIGINT AS pages,
  sum(CASE WHEN json_type(doc, '$.studies') = 'ARRAY' THEN json_array_length(doc, '$.studies') ELSE 0 END)::BIGINT AS studies
FROM checked WHERE reason IS NULL GROUP BY 1"""

FIRST_STUDY = f"""WITH {PAGES}
SELECT page_id, nct_id, {_str('s', PS + '.identificationModule.briefTitle')} AS brief_title
FROM keyed WHERE position = 1"""

LIMIT_STUDIES = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id FROM keyed WHERE position <= 5"""

STUDY_KEYS = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  {_str('s', PS + '.statusModule.lastUpdatePostDateStruct.date')} AS source_updated_at,
  (nct_id IS NULL OR nct_id = '') AS id_missing
FROM keyed"""

STUDY_HEADLINES = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  {_str('s', PS + '.identificationModule.briefTitle')} AS brief_title,
  {_str('s', PS + '.statusModule.overallStatus')} AS overall_status
FROM keyed"""


def _count(path: str) -> str:
    return f"(CASE WHEN json_type(s, '{path}') = 'ARRAY' THEN json_array_length(s, '{path}') ELSE 0 END)::INTEGER"


CHILD_COUNTS = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  {_count(PS + '.sponsorCollaboratorsModule.collaborators')} AS n_collaborators,
  {_count(PS + '.conditionsModule.conditions')} AS n_conditions,
  {_count(PS + '.conditionsModule.keywords')} AS n_keywords,
  {_count(PS + '.armsInterventionsModule.interventions')} AS n_interventions,
  {_count(PS + '.contactsLocationsModule.locations')} AS n_locations
FROM keyed"""

STATUS_DATES = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  {_str('s', PS + '.identificationModule.briefTitle')} AS brief_title,
  {_str('s', PS + '.statusModule.statusVerifiedDate')} AS verified_date,
  {_str('s', PS + '.statusModule.overallStatus')} AS overall_status,
  {_str('s', PS + '.statusModule.startDateStruct.date')} AS start_date,
  {_str('s', PS + '.statusModule.startDateStruct.type')} AS start_type,
  {_str('s', PS + '.statusModule.primaryCompletionDateStruct.date')} AS primary_completion_date,
  {_str('s', PS + '.statusModule.primaryCompletionDateStruct.type')} AS primary_completion_type,
  {_str('s', PS + '.statusModule.completionDateStruct.date')} AS completion_date,
  {_str('s', PS + '.statusModule.completionDateStruct.type')} AS completion_type,
  {_str('s', PS + '.statusModule.lastUpdatePostDateStruct.date')} AS last_update_date,
  {_str('s', PS + '.statusModule.lastUpdatePostDateStruct.type')} AS last_update_type
FROM keyed"""

SPONSOR_DETAIL = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  {_str('s', PS + '.sponsorCollaboratorsModule.leadSponsor.name')} AS lead_sponsor_name,
  {_str('s', PS + '.sponsorCollaboratorsModule.leadSponsor.class')} AS lead_sponsor_class,
  {_str('s', PS + '.sponsorCollaboratorsModule.collaborators[0].name')} AS first_collaborator_name,
  {_str('s', PS + '.sponsorCollaboratorsModule.collaborators[0].class')} AS first_collaborator_class
FROM keyed"""

FIRST_INTERVENTION = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  {_str('s', PS + '.armsInterventionsModule.interventions[0].type')} AS intervention_type,
  {_str('s', PS + '.armsInterventionsModule.interventions[0].name')} AS intervention_name
FROM keyed"""

FIRST_LOCATION = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  {_str('s', PS + '.contactsLocationsModule.locations[0].facility')} AS facility,
  {_str('s', PS + '.contactsLocationsModule.locations[0].city')} AS city,
  {_str('s', PS + '.contactsLocationsModule.locations[0].country')} AS country
FROM keyed"""

STUDY_HISTORY = f"""WITH {PAGES},
ids AS (SELECT DISTINCT nct_id FROM keyed WHERE run_id = '20261005T040007Z' AND nct_id IS NOT NULL AND nct_id <> '')
SELECT record_id, nct_id, ingestion_run_id, extracted_at, source_updated_at FROM raw_studies
WHERE nct_id IN (SELECT nct_id FROM ids)"""

ENROLLMENT_BY_PHASE = f"""{BASE},{_LABELS}
SELECT l.phase_label, count(*)::BIGINT AS studies, sum(s.enrollment)::BIGINT AS total_enrollment,
  avg(s.enrollment)::DOUBLE AS mean_enrollment, quantile_cont(s.enrollment, 0.5)::DOUBLE AS median_enrollment
FROM silver s JOIN labels l ON l.nct_id = s.nct_id WHERE s.enrollment IS NOT NULL GROUP BY 1"""

IMAGING_TRENDS = f"""{BASE},{_IMAGING}
SELECT year(s.start_date)::INTEGER AS start_year, count(*)::BIGINT AS studies,
  count(*) FILTER (WHERE f.pet_ct)::BIGINT AS pet_ct, count(*) FILTER (WHERE f.pet)::BIGINT AS pet,
  count(*) FILTER (WHERE f.mri)::BIGINT AS mri, count(*) FILTER (WHERE f.other)::BIGINT AS other,
  count(*) FILTER (WHERE f.pet_ct OR f.pet OR f.mri OR f.other)::BIGINT AS any_imaging
FROM silver s JOIN flags f ON f.nct_id = s.nct_id WHERE s.start_date IS NOT NULL GROUP BY 1"""

SITE_FOOTPRINT = f"""{BASE},
site_counts AS (SELECT nct_id, count(*) AS sites FROM location_el WHERE json_type(e) = 'OBJECT' GROUP BY 1),
country_pairs AS (SELECT DISTINCT s.lead_sponsor_name AS sponsor_name, upper(l.country) AS country
  FROM silver s JOIN locations l ON l.nct_id = s.nct_id WHERE l.country IS NOT NULL AND s.lead_sponsor_name IS NOT NULL)
SELECT s.lead_sponsor_name AS sponsor_name, count(*)::BIGINT AS studies, coalesce(sum(c.sites), 0)::BIGINT AS sites,
  (SELECT count(*) FROM country_pairs p WHERE p.sponsor_name = s.lead_sponsor_name)::BIGINT AS countries
FROM silver s LEFT JOIN site_counts c ON c.nct_id = s.nct_id
WHERE s.lead_sponsor_name IS NOT NULL GROUP BY 1"""

SPONSOR_CLASS_TRENDS = f"""{BASE},
counts AS (SELECT year(start_date)::INTEGER AS start_year, lead_sponsor_class, count(*)::BIGINT AS studies
  FROM silver WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT start_year, lead_sponsor_class, studies,
  studies - lag(studies) OVER (PARTITION BY lead_sponsor_class ORDER BY start_year) AS change
FROM counts"""

def _kind(value: str) -> str:
    return (
        f"CASE json_type({value}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' "
        f"WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'BOOLEAN' THEN 'boolean' "
        f"WHEN 'NULL' THEN 'null' ELSE 'float' END"
    )


def _size(value: str) -> str:
    return (
        f"CASE json_type({value}) WHEN 'OBJECT' THEN len(json_keys({value})) "
        f"WHEN 'ARRAY' THEN json_array_length({value}) END"
    )


def _entries(name: str, source: str, doc: str, keys: str) -> str:
    """(keys..., key, v) for each key of the object ``doc`` in ``source``."""
    return f"""
{name} AS (
  SELECT DISTINCT {keys}, k AS key, json_extract({doc}, '$."' || replace(k, '"', '\\"') || '"') AS v
  FROM (SELECT *, unnest(json_keys({doc})) AS k FROM {source} WHERE json_type({doc}) = 'OBJECT'))"""


DESCRIBE_ENVELOPE = f"""WITH {PAGES},
usable AS (SELECT page_id, doc FROM checked WHERE reason IS NULL),{_entries('entries', 'usable', 'doc', 'page_id')}
SELECT key, {_kind('v')} AS kind, count(*)::BIGINT AS pages, min({_size('v')})::BIGINT AS min_size,
  max({_size('v')})::BIGINT AS max_size
FROM entries GROUP BY 1, 2"""

_SELECTED = (
    "('identificationModule', 'statusModule', 'sponsorCollaboratorsModule', 'conditionsModule', "
    "'designModule', 'armsInterventionsModule', 'contactsLocationsModule')"
)

DESCRIBE_MODULE_FIELDS = f"""WITH {PAGES},
sections AS (SELECT page_id, position, json_extract(s, '$.protocolSection') AS ps FROM studies),{_entries('modules', 'sections', 'ps', 'page_id, position')},
chosen AS (SELECT page_id, position, key AS module, v AS body FROM modules WHERE key IN {_SELECTED}),{_entries('fields', 'chosen', 'body', 'page_id, position, module')}
SELECT module, key AS field, {_kind('v')} AS kind, count(*)::BIGINT AS studies, min({_size('v')})::BIGINT AS min_size,
  max({_size('v')})::BIGINT AS max_size
FROM fields GROUP BY 1, 2, 3"""

MODULE_AVAILABILITY = f"""WITH {PAGES},
names AS (SELECT unnest([{_SELECTED[1:-1]}]) AS module),
flags AS (
  SELECT n.module, coalesce(json_type(s.s, '$.protocolSection."' || n.module || '"') = 'OBJECT'
    AND len(json_keys(json_extract(s.s, '$.protocolSection."' || n.module || '"'))) > 0, false) AS available
  FROM studies s, names n)
SELECT module, count(*) FILTER (WHERE available)::BIGINT AS available,
  count(*) FILTER (WHERE NOT available)::BIGINT AS unavailable
FROM flags GROUP BY 1"""

STAMP_RUN = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, '20261201T050607Z' AS ingestion_run_id,
  TIMESTAMP '2026-12-01 05:06:07' AS extracted_at
FROM keyed"""

CONDITIONS_KEYWORDS = f"""WITH {PAGES}
SELECT page_id, position::INTEGER AS position, nct_id,
  coalesce(list_transform(list_filter(
    CASE WHEN json_type(s, '{PS}.conditionsModule.conditions') = 'ARRAY'
      THEN json_extract(s, '{PS}.conditionsModule.conditions[*]') END,
    lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$')), []) AS conditions,
  coalesce(list_transform(list_filter(
    CASE WHEN json_type(s, '{PS}.conditionsModule.keywords') = 'ARRAY'
      THEN json_extract(s, '{PS}.conditionsModule.keywords[*]') END,
    lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$')), []) AS keywords
FROM keyed"""

# Query name -> reference SQL, for the jobs checked against DuckDB.
# Every snapshot cleaned as the cleaned tables clean current ones.
ALL_SILVER = f"""{CURRENT.split('ranked AS')[0]}
cur AS (SELECT *, CASE WHEN json_valid(source_payload) THEN source_payload::JSON END AS p FROM dated),{SILVER},
stored AS (SELECT silver.*, ingestion_run_id FROM silver JOIN dated USING (record_id))"""
COMPARED = (
    "brief_title overall_status study_type start_date primary_completion_date completion_date "
    "lead_sponsor_name lead_sponsor_class enrollment has_results"
).split()

STATUS_TIMELINE = f"""WITH {ALL_SILVER},
runs AS (SELECT DISTINCT ingestion_run_id AS run_id FROM raw_studies),
stood AS (
  SELECT run_id, overall_status, row_number() OVER (
    PARTITION BY run_id, nct_id ORDER BY last_update_date DESC NULLS LAST, ingestion_run_id DESC, record_id DESC) AS rn
  FROM runs JOIN stored ON ingestion_run_id <= run_id)
SELECT run_id, overall_status, count(*) AS studies FROM stood WHERE rn = 1 GROUP BY ALL"""

STUDY_CHANGE_LOG = f"WITH {ALL_SILVER}\n" + " UNION ALL ".join(
    f"""SELECT nct_id, record_id, ingestion_run_id, '{name}' AS field, old_value, new_value FROM (
  SELECT *, {name}::VARCHAR AS new_value, lag({name}::VARCHAR) OVER loads AS old_value, row_number() OVER loads AS n FROM stored
  WINDOW loads AS (PARTITION BY nct_id ORDER BY ingestion_run_id, record_id))
WHERE n > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in COMPARED
)

FIELD_COMPLETENESS = f"""WITH {ALL_SILVER},
counted AS (""" + " UNION ALL ".join(
    f"SELECT ingestion_run_id AS run_id, '{name}' AS field, count(*) AS n, count(*) - count({name}) AS m FROM stored GROUP BY ALL"
    for name in [*COMPARED, "last_update_date"]
) + """),
summed AS (SELECT *, sum(n) OVER before AS n0, sum(m) OVER before AS m0 FROM counted
  WINDOW before AS (PARTITION BY field ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
scored AS (SELECT *, (m + m0) / (n + n0) AS p,
  CASE WHEN m + m0 > 0 AND m + m0 < n + n0 THEN (m / n - m0 / n0) / sqrt(p * (1 - p) * (1 / n + 1 / n0)) END AS z FROM summed)
SELECT run_id, field, n AS rows, m AS missing, z, coalesce(z > 3 AND m >= 5, false) AS alarm FROM scored"""

DASHBOARD_CUBE = f"""{BASE},
labels AS (SELECT s.nct_id, coalesce(string_agg(DISTINCT phase, '/' ORDER BY phase), 'NOT_REPORTED') AS label
  FROM silver s LEFT JOIN phases USING (nct_id) GROUP BY ALL),
hosts AS (SELECT DISTINCT s.nct_id, upper(trim(country)) AS host FROM silver s LEFT JOIN locations l
  ON l.nct_id = s.nct_id AND trim(country) <> ''),
rows AS (SELECT DISTINCT s.nct_id, unnest([strftime(start_date, '%Y'), 'all']) AS start_year, st.status AS overall_status,
    ph.phase AS phase_label, c.country
  FROM silver s JOIN labels USING (nct_id) JOIN hosts h USING (nct_id), unnest([s.overall_status, 'all']) st(status),
    unnest([label, 'all']) ph(phase), unnest([host, 'all']) c(country))
SELECT start_year, overall_status, phase_label, country, count(DISTINCT nct_id) AS studies FROM rows GROUP BY ALL"""

_STRINGS = {
    "cond": f"SELECT nct_id, {_str('e', '$')} AS s FROM condition_el",
    "intr": f"SELECT nct_id, {_str('e', '$.name')} FROM intervention_el",
    "term": f"SELECT nct_id, {_str('e', '$')} FROM keyword_el UNION ALL SELECT nct_id, {_str('p', PS + '.identificationModule.briefTitle')} FROM cur "
    f"UNION ALL SELECT nct_id, {_str('p', PS + '.descriptionModule.briefSummary')} FROM cur",
}
_WORDS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{N}}]+')"
SEARCH_STUDIES = f"""{BASE},
strings AS (SELECT 'cond' AS kind, * FROM ({_STRINGS['cond']}) UNION ALL SELECT 'intr', * FROM ({_STRINGS['intr']})
  UNION ALL SELECT 'term', * FROM ({_STRINGS['cond']} UNION ALL {_STRINGS['intr']} UNION ALL {_STRINGS['term']})),
held AS (SELECT kind, nct_id, unnest({_WORDS.format('s')}) AS word FROM strings),
lengths AS (SELECT kind, nct_id, count(*) AS l FROM held GROUP BY ALL),
totals AS (SELECT kind, count(*) AS n, avg(l) AS a FROM lengths GROUP BY ALL),
counts AS (SELECT kind, nct_id, word, count(*) AS f FROM held GROUP BY ALL),
holders AS (SELECT kind, word, count(*) AS d FROM counts GROUP BY ALL),
wanted AS (SELECT DISTINCT term_id, term, CASE WHEN field IN ('cond', 'intr') THEN field ELSE 'term' END AS kind,
    unnest({_WORDS.format('term')}) AS word, len(list_distinct({_WORDS.format('term')})) AS needed FROM search_terms WHERE active)
SELECT term_id, term, nct_id, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)) AS score
FROM wanted JOIN counts USING (kind, word) JOIN holders USING (kind, word) JOIN totals USING (kind) JOIN lengths USING (kind, nct_id)
GROUP BY term_id, term, nct_id, needed HAVING count(*) = needed"""

REPAIR_BRONZE = f"""WITH judged AS (
  SELECT *, CASE WHEN NOT json_valid(source_payload) OR json_type(source_payload) <> 'OBJECT' THEN 'payload_is_object'
    WHEN nct_id IS DISTINCT FROM {_str('source_payload', PS + '.identificationModule.nctId')} THEN 'id_matches_payload' END AS broken
  FROM raw_studies),
sound AS (SELECT *, min(record_id) OVER (PARTITION BY nct_id, ingestion_run_id) AS first FROM judged WHERE broken IS NULL)
SELECT record_id, nct_id, ingestion_run_id, broken AS rule, NULL::BIGINT AS kept_record_id FROM judged WHERE broken IS NOT NULL
UNION ALL SELECT record_id, nct_id, ingestion_run_id, 'study_run_unique', first FROM sound WHERE record_id > first"""

REFERENCE_SQL = {
    "current_studies": CURRENT_STUDIES,
    "silver_studies": SILVER_STUDIES,
    "study_phases": STUDY_PHASES,
    "study_conditions": STUDY_CONDITIONS,
    "study_keywords": STUDY_KEYWORDS,
    "study_interventions": STUDY_INTERVENTIONS,
    "study_locations": STUDY_LOCATIONS,
    "study_sponsors": STUDY_SPONSORS,
    "recruiting_count": RECRUITING_COUNT,
    "phase_distribution": PHASE_DISTRIBUTION,
    "active_by_country": ACTIVE_BY_COUNTRY,
    "top_sponsors": TOP_SPONSORS,
    "intervention_types": INTERVENTION_TYPES,
    "trial_duration": TRIAL_DURATION,
    "duration_by_phase": DURATION_BY_PHASE,
    "stale_studies": STALE_STUDIES,
    "imaging_usage": IMAGING_USAGE,
    "imaging_cohort": IMAGING_COHORT,
    "trial_trends": TRIAL_TRENDS,
    "recruiting_by_country": RECRUITING_BY_COUNTRY,
    "condition_cooccurrence": CONDITION_COOCCURRENCE,
    "results_reporting_rate": RESULTS_REPORTING_RATE,
    "sponsor_portfolio": SPONSOR_PORTFOLIO,
    "overdue_studies": OVERDUE_STUDIES,
    "studies_as_of": STUDIES_AS_OF,
    "quality_report": QUALITY_REPORT,
    "freshness": FRESHNESS,
    "update_cadence": UPDATE_CADENCE,
    "late_snapshots": LATE_SNAPSHOTS,
    "status_transitions": STATUS_TRANSITIONS,
    "check_bronze": CHECK_BRONZE,
    "scan_pages": SCAN_PAGES,
    "page_quarantine": PAGE_QUARANTINE,
    "require_id": REQUIRE_ID,
    "dedupe_in_run": DEDUPE_IN_RUN,
    "skip_loaded": SKIP_LOADED,
    "load_outcomes": LOAD_OUTCOMES,
    "load_bronze": LOAD_BRONZE,
    "count_studies": COUNT_STUDIES,
    "first_study": FIRST_STUDY,
    "limit_studies": LIMIT_STUDIES,
    "study_keys": STUDY_KEYS,
    "study_headlines": STUDY_HEADLINES,
    "child_counts": CHILD_COUNTS,
    "status_dates": STATUS_DATES,
    "sponsor_detail": SPONSOR_DETAIL,
    "first_intervention": FIRST_INTERVENTION,
    "first_location": FIRST_LOCATION,
    "study_history": STUDY_HISTORY,
    "enrollment_by_phase": ENROLLMENT_BY_PHASE,
    "imaging_trends": IMAGING_TRENDS,
    "site_footprint": SITE_FOOTPRINT,
    "sponsor_class_trends": SPONSOR_CLASS_TRENDS,
    "describe_envelope": DESCRIBE_ENVELOPE,
    "describe_module_fields": DESCRIBE_MODULE_FIELDS,
    "module_availability": MODULE_AVAILABILITY,
    "stamp_run": STAMP_RUN,
    "conditions_keywords": CONDITIONS_KEYWORDS,
    "dashboard_cube": DASHBOARD_CUBE,
    "search_studies": SEARCH_STUDIES,
    "repair_bronze": REPAIR_BRONZE,
    "status_timeline": STATUS_TIMELINE,
    "study_change_log": STUDY_CHANGE_LOG,
    "field_completeness": FIELD_COMPLETENESS,
}
