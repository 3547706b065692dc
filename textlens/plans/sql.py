"""Reference SQL (DuckDB dialect) stating what the jobs of :mod:`textlens.plans.jobs` return.

Each constant is a standalone query over the tables registered as views under their own names
(``fragments``, ``user_profiles``, ...). Tests run them with DuckDB and compare with the Spark
jobs. They restate the rules independently: DuckDB's RE2 has no look-around, so sentences are
cut by inserting a line break after end marks; lambdas use DuckDB's ``lambda x: ...`` form.
"""

from __future__ import annotations

from textlens.functions.wordlists import BUILTIN_STOPWORDS, DEFAULT_CONCEPTS, EMOJI_SYMBOLS, EMOTICON_WORDS
from textlens.plans import jobs


def _quote(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


def _uuid(col: str) -> str:
    h = f"array_to_string(list_reverse(regexp_extract_all(lower(hex({col})), '..')), '')"
    return (
        f"CASE WHEN octet_length({col}) = 16 THEN concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), "
        f"substr({h}, 13, 4), substr({h}, 17, 4), substr({h}, 21, 12)) END"
    )


FLAGS_OK = (
    "has_personalization = false AND implausible_use_count = false AND possible_retry = false AND "
    "possible_entire_model = false AND possible_personalization = false AND possible_corruption = false"
)

RECORDS = f"""recs AS (
  SELECT lower(hex(fragment_id)) AS record_id, ended_at AS ts, {_uuid('user_id')} AS user_id,
         {_uuid('install_id')} AS install_id, geo.country AS country,
         * EXCLUDE (fragment_id, user_id, install_id)
  FROM fragments
)"""

def _sentences(source: str = "recs", carry: tuple[str, ...] = ("record_id", "user_id")) -> str:
    """CTEs sent_src, sents, sents2: one row per non-empty sentence with sent_pos, tokens, sentence."""
    c = ", ".join(carry)
    split = (
        r"string_split_regex(regexp_replace(lower(text), '([.!?]+)([\s\p{Z}])', '\1' || chr(10) || '\2', 'g'), '[\r\n]')"
    )
    toks = r"list_transform(" + split + r", lambda p: regexp_extract_all(p, '[^\s\p{Z}]+'))"
    return f"""sent_src AS (
  SELECT {c}, list_filter({toks}, lambda t: len(t) > 0) AS sl FROM {source}
), sents AS (
  SELECT {c}, unnest(range(len(sl))) AS sent_pos, unnest(sl) AS tokens FROM sent_src
), sents2 AS (
  SELECT {c}, CAST(sent_pos AS INTEGER) AS sent_pos, tokens, array_to_string(tokens, ' ') AS sentence FROM sents
)"""


SENTENCES = _sentences()

EXTRA_STOP = """extra_stop AS (
  SELECT DISTINCT lower(trim(word)) AS word FROM stopword_lines WHERE lower(trim(word)) <> ''
)"""


def _day(ts: str) -> str:
    return f"strftime(CAST(timezone('UTC', {ts}) AS DATE), '%Y-%m-%d')"


def _week(ts: str) -> str:
    d = f"CAST(timezone('UTC', {ts}) AS DATE)"
    return f"strftime({d} - CAST(dayofweek({d}) AS INTEGER), '%Y-%m-%d')"


def _month(ts: str) -> str:
    return f"strftime(CAST(timezone('UTC', {ts}) AS DATE), '%Y-%m')"


def _year(ts: str) -> str:
    return f"strftime(CAST(timezone('UTC', {ts}) AS DATE), '%Y')"


def _record_match(vocab: str, keywords) -> str:
    """F7 over a list column of tokens for the job keyword list."""
    parts = []
    for k in keywords:
        if k.startswith("regex:"):
            p = k[len("regex:"):]
            parts.append(f"len(list_filter({vocab}, lambda t: regexp_matches(t, '(?i)^(?:{p})'))) > 0")
        else:
            words = [w for w in k.replace("_", " ").split() if w]
            parts.append("(" + " AND ".join(f"list_contains({vocab}, '{w}')" for w in words) + ")")
    return "(" + " OR ".join(parts) + ")"


KW_VOCAB = r"list_distinct(regexp_extract_all(lower(text), '[^\s\p{Z}]+'))"

SCAN_CORPUS_SQL = f"WITH {RECORDS} SELECT record_id, ts, user_id, install_id, country, text FROM recs"

QUALITY_FILTERED_SQL = f"WITH {RECORDS} SELECT record_id, ts AS ended_at FROM recs WHERE {FLAGS_OK}"

TIME_RANGE_SQL = (
    f"WITH {RECORDS} SELECT record_id, ts AS ended_at FROM recs "
    f"WHERE ts >= TIMESTAMPTZ '{jobs.TIME_RANGE[0]} 00:00:00+00' "
    f"AND ts < TIMESTAMPTZ '{jobs.TIME_RANGE[1]} 00:00:00+00' + INTERVAL 1 DAY"
)

BRAND_VALUES_SQL = f"""WITH {RECORDS}
SELECT record_id, device_brand AS value FROM recs
WHERE lower(device_brand) IN ('velmora') OR regexp_matches(device_brand, '(?i)^tar')"""

GEO_RADIUS_SQL = f"""WITH {RECORDS}
SELECT record_id, CAST(geo.location.latitude AS DOUBLE) AS latitude, CAST(geo.location.longitude AS DOUBLE) AS longitude
FROM recs
WHERE {" OR ".join(
    f"(pow(CAST(geo.location.latitude AS DOUBLE) - ({a}), 2) + pow(CAST(geo.location.longitude AS DOUBLE) - ({b}), 2) <= 0.25)"
    for a, b in jobs.GEO_CENTRES)}"""

LANGUAGES_SQL = f"""WITH {RECORDS}
SELECT record_id, array_to_string(enabled_languages, ',') AS languages FROM recs
WHERE list_has_any(enabled_languages, [{_quote(jobs.LANGUAGES)}])"""

COMPLETE_DIMS_SQL = f"""WITH {RECORDS}
SELECT record_id, geo.city.name AS city, geo.subdivisions[1].name AS subdivision FROM recs
WHERE geo.city.name IS NOT NULL AND geo.subdivisions IS NOT NULL AND len(geo.subdivisions) > 0
  AND install_id IS NOT NULL"""

RECORDS_BY_KEYWORD_SQL = f"WITH {RECORDS} SELECT record_id FROM recs WHERE {_record_match(KW_VOCAB, jobs.KEYWORDS)}"

TIME_BUCKETS_SQL = f"""WITH {RECORDS}
SELECT record_id, {_day('ts')} AS day, {_week('ts')} AS week, {_month('ts')} AS month, {_year('ts')} AS year FROM recs"""

PROJECT_DIMS_SQL = f"WITH {RECORDS} SELECT record_id, geo.city.name AS city, device_brand AS brand, geo.country AS country FROM recs"

ARRAY_DIMS_SQL = f"""WITH {RECORDS}
SELECT record_id, CASE WHEN len(geo.subdivisions) > 0 THEN geo.subdivisions[1].name END AS subdivision,
       array_to_string(enabled_languages, ',') AS languages FROM recs"""

NORMALIZED_IDS_SQL = f"WITH {RECORDS} SELECT record_id, user_id AS user_uuid, install_id AS install_uuid FROM recs"

UNION_ARCHIVE_LIVE_SQL = f"""WITH {RECORDS}, legacy AS (
  SELECT lower(hex(fragment_id)) AS record_id, ended_at FROM legacy_fragments
)
SELECT record_id, 'archive' AS source, ended_at, CAST(NULL AS VARCHAR) AS received_day FROM legacy
WHERE ended_at >= TIMESTAMPTZ '2015-12-01 00:00:00+00' AND ended_at < TIMESTAMPTZ '2016-02-01 00:00:00+00'
UNION ALL
SELECT record_id, 'live', ts, received_day FROM recs WHERE received_day >= '2016-02-01' AND received_day <= '2016-03-31'"""

SENTENCES_SQL = f"WITH {RECORDS}, {SENTENCES} SELECT record_id, sent_pos, sentence FROM sents2"
TOKENS_SQL = f"WITH {RECORDS}, {SENTENCES} SELECT record_id, sent_pos, tokens FROM sents2"
WHOLE_SENTENCE_TERMS_SQL = f"WITH {RECORDS}, {SENTENCES} SELECT record_id, sent_pos, sentence AS term FROM sents2"

BAG_SENTENCES_SQL = f"""WITH {RECORDS}, {SENTENCES}
SELECT record_id, sent_pos, sentence FROM sents2
WHERE {" AND ".join(f"list_contains(tokens, '{w}')" for w in jobs.BAG.split())}"""

PHRASE_SENTENCES_SQL = f"""WITH {RECORDS}, {SENTENCES}
SELECT record_id, sent_pos, sentence FROM sents2
WHERE contains(' ' || sentence || ' ', ' {jobs.PHRASE.replace('_', ' ')} ')"""

_PATTERN = jobs.PATTERN[len("regex:"):]
PATTERN_SENTENCES_SQL = f"""WITH {RECORDS}, flagged AS (
  SELECT *, len(list_filter({KW_VOCAB}, lambda t: regexp_matches(t, '(?i)^(?:{_PATTERN})'))) > 0 AS rec_ok FROM recs
), {_sentences("flagged", ("record_id", "user_id", "rec_ok"))}
SELECT record_id, sent_pos, sentence FROM sents2
WHERE len(list_filter(tokens, lambda t: regexp_matches(t, '(?i)^(?:{_PATTERN})'))) > 0
   OR (contains(sentence, '{_PATTERN.replace('_', ' ')}') AND rec_ok)"""

UNIGRAM_COUNTS = f"""counts AS (
  SELECT term, count(*) AS freq, count(DISTINCT user_id) AS users
  FROM (SELECT user_id, unnest(tokens) AS term FROM sents2) GROUP BY term
)"""

FREQ_AND_USERS_SQL = f"WITH {RECORDS}, {SENTENCES}, {UNIGRAM_COUNTS} SELECT term, freq, users FROM counts"
MIN_SUPPORT_SQL = f"WITH {RECORDS}, {SENTENCES}, {UNIGRAM_COUNTS} SELECT term, freq, users FROM counts WHERE freq >= 25 AND users >= 25"
RANKED_TERMS_SQL = f"""WITH {RECORDS}, {SENTENCES}, {UNIGRAM_COUNTS}
SELECT term, freq, users, row_number() OVER (ORDER BY users DESC, freq DESC, term ASC) AS rank FROM counts"""
TOP_TERMS_SQL = f"""WITH {RECORDS}, {SENTENCES}, {UNIGRAM_COUNTS}
SELECT * FROM (SELECT term, freq, users, row_number() OVER (ORDER BY users DESC, freq DESC, term ASC) AS rank FROM counts)
WHERE rank <= 100"""

WINDOWS_2 = """wins AS (
  SELECT record_id, sent_pos, CAST(p AS INTEGER) AS pos, tokens[p + 1] || ' ' || tokens[p + 2] AS term,
         [tokens[p + 1], tokens[p + 2]] AS words
  FROM (SELECT record_id, sent_pos, tokens, unnest(range(greatest(len(tokens) - 1, 0))) AS p FROM sents2)
)"""

NGRAMS_SQL = f"""WITH {RECORDS}, {SENTENCES}, {EXTRA_STOP}, {WINDOWS_2}
SELECT record_id, sent_pos, pos, term FROM wins
WHERE NOT (words[1] IN (SELECT word FROM extra_stop) AND words[2] IN (SELECT word FROM extra_stop))"""

DROP_STOPWORD_TERMS_SQL = NGRAMS_SQL

WEB_NOISE_FREE_SQL = f"""WITH {RECORDS}, {SENTENCES}
SELECT record_id, sent_pos, CAST(p AS INTEGER) AS pos, tokens[p + 1] AS term
FROM (SELECT record_id, sent_pos, tokens, unnest(range(len(tokens))) AS p FROM sents2)
WHERE NOT regexp_matches(replace(tokens[p + 1], ' ', ''), 'http|20&|://|%|/|=|\\^uri|\\.')"""

_MONTH_CITY = f"""WITH {RECORDS}
SELECT {_month('ts')} AS month, geo.city.name AS city, count(*) AS freq, count(DISTINCT user_id) AS users
FROM recs
WHERE {FLAGS_OK} AND {_record_match(KW_VOCAB, jobs.KEYWORDS)} AND geo.city.name IS NOT NULL
GROUP BY 1, 2"""
MONTHLY_CITY_STATS_SQL = _MONTH_CITY

USERS_BY_BRAND_SQL = f"""WITH {RECORDS}
SELECT DISTINCT user_id AS user_uuid, device_brand FROM recs
WHERE {FLAGS_OK} AND {_record_match(KW_VOCAB, jobs.KEYWORDS)} AND user_id IS NOT NULL AND device_brand IS NOT NULL"""

INSTALLS_BY_BRAND_SQL = f"""WITH {RECORDS}
SELECT DISTINCT install_id AS install_uuid, device_brand FROM recs
WHERE {FLAGS_OK} AND {_record_match(KW_VOCAB, jobs.KEYWORDS)} AND install_id IS NOT NULL AND device_brand IS NOT NULL"""

US_SUBDIVISION_STATS_SQL = f"""WITH {RECORDS}
SELECT geo.subdivisions[1].name AS subdivision, count(*) AS freq, count(DISTINCT user_id) AS users
FROM recs
WHERE {FLAGS_OK} AND upper(geo.country) = 'US' AND ts >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
  AND len(geo.subdivisions) > 0 AND geo.subdivisions[1].name IS NOT NULL
GROUP BY 1"""

GEO_DAILY_STATS_SQL = f"""WITH {RECORDS}
SELECT {_day('ts')} AS day, count(*) AS freq, count(DISTINCT user_id) AS users FROM recs
WHERE {FLAGS_OK} AND ({" OR ".join(
    f"(pow(CAST(geo.location.latitude AS DOUBLE) - ({a}), 2) + pow(CAST(geo.location.longitude AS DOUBLE) - ({b}), 2) <= 0.25)"
    for a, b in jobs.GEO_CENTRES)})
GROUP BY 1"""

COHORT_USERS_SQL = f"""WITH {RECORDS}, members AS (
  SELECT DISTINCT lower(trim(member_uuid)) AS k FROM cohort_members WHERE cohort = 'beta_testers' AND kind = 'user'
)
SELECT record_id, user_id AS user_uuid FROM recs WHERE user_id IN (SELECT k FROM members)"""

COHORT_INSTALLS_SQL = f"""WITH {RECORDS}, members AS (
  SELECT DISTINCT lower(trim(member_uuid)) AS k FROM cohort_members WHERE cohort = 'promo_wave' AND kind = 'install'
)
SELECT record_id, install_id AS install_uuid FROM recs WHERE install_id IN (SELECT k FROM members)"""

COHORT_INSTALL_USERS_SQL = f"""WITH {RECORDS}, members AS (
  SELECT DISTINCT lower(trim(member_uuid)) AS k FROM cohort_members WHERE cohort = 'promo_wave' AND kind = 'install'
)
SELECT DISTINCT user_id AS user_uuid, install_id AS install_uuid FROM recs
WHERE install_id IN (SELECT k FROM members) AND upper(geo.country) = 'US'
  AND ts >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND {FLAGS_OK} AND user_id IS NOT NULL"""

GENDER_LOOKUP = """genders AS (
  SELECT lower(trim(user_uuid)) AS k, max(gender) AS gender FROM user_profiles
  WHERE gender IS NOT NULL AND user_uuid IS NOT NULL GROUP BY 1
)"""

RECORDS_WITH_GENDER_SQL = f"""WITH {RECORDS}, {GENDER_LOOKUP}
SELECT record_id, user_id AS user_uuid, gender FROM recs JOIN genders ON recs.user_id = genders.k"""

MONTHLY_GENDER_STATS_SQL = f"""WITH {RECORDS}, {GENDER_LOOKUP}
SELECT {_month('ts')} AS month, gender, count(*) AS freq, count(DISTINCT user_id) AS users
FROM recs JOIN genders ON recs.user_id = genders.k WHERE {FLAGS_OK} GROUP BY 1, 2"""

PROFILE_VALUES = """profile AS (
  SELECT k, s.age_group AS age_group, s.segment AS segment FROM (
    SELECT lower(trim(user_uuid)) AS k, max({'age_group': age_group, 'segment': segment}) AS s FROM user_profiles
    WHERE user_uuid IS NOT NULL AND age_group IS NOT NULL AND segment IS NOT NULL GROUP BY 1)
)"""

RECORDS_WITH_PROFILE_SQL = f"""WITH {RECORDS}, {PROFILE_VALUES}
SELECT record_id, user_id AS user_uuid, age_group, segment FROM recs JOIN profile ON recs.user_id = profile.k"""

OS_BY_USER = f"""act AS (
  SELECT {_uuid('metadata.install_id')} AS install_key, device_info.os.name AS os_name FROM activations
), per_install AS (
  SELECT install_key, max(os_name) AS os_name FROM act WHERE install_key IS NOT NULL AND os_name IS NOT NULL GROUP BY 1
), bridge AS (
  SELECT DISTINCT lower(trim(install_uuid)) AS install_key, lower(trim(user_uuid)) AS user_key FROM install_links
), os_user AS (
  SELECT user_key, max(os_name) AS os_name FROM per_install JOIN bridge USING (install_key) GROUP BY 1
)"""

RECORDS_WITH_OS_SQL = f"""WITH {RECORDS}, {OS_BY_USER}
SELECT record_id, user_id AS user_uuid, os_user.os_name FROM recs JOIN os_user ON recs.user_id = os_user.user_key"""

SEGMENT_OS_STATS_SQL = f"""WITH {RECORDS}, {OS_BY_USER}, seg AS (
  SELECT lower(trim(user_uuid)) AS k, max(segment) AS segment FROM user_profiles
  WHERE user_uuid IS NOT NULL AND segment IS NOT NULL GROUP BY 1
)
SELECT segment, os_user.os_name AS os_name, count(*) AS freq, count(DISTINCT user_id) AS users
FROM recs JOIN seg ON recs.user_id = seg.k JOIN os_user ON recs.user_id = os_user.user_key
WHERE {FLAGS_OK} GROUP BY 1, 2"""

SIDE_FILTERED_SQL = f"""WITH {RECORDS}, seg AS (
  SELECT DISTINCT lower(trim(user_uuid)) AS k FROM user_profiles
  WHERE lower(trim(CAST(segment AS VARCHAR))) IN ('student', 'gamer')
), ref AS (
  SELECT DISTINCT {_uuid('metadata.install_id')} AS k FROM activations
  WHERE lower(trim(CAST(referrer.source AS VARCHAR))) IN ('partner')
)
SELECT record_id, user_id AS user_uuid, install_id AS install_uuid FROM recs
WHERE user_id IN (SELECT k FROM seg) AND install_id IN (SELECT k FROM ref WHERE k IS NOT NULL)"""

SIDE_TABLE_SQL = f"SELECT {_uuid('metadata.install_id')} AS key, device_info.os.name AS os_name FROM activations"

STOPWORD_TABLE_SQL = f"""SELECT DISTINCT w AS word FROM (
  SELECT lower(trim(word)) AS w FROM stopword_lines
  UNION ALL SELECT unnest([{_quote(BUILTIN_STOPWORDS)}])
) WHERE w <> ''"""

WORD_VECTORS_SQL = r"""WITH parsed AS (
  SELECT string_split_regex(trim(line, ' '), ' +') AS f FROM vector_lines
), ok AS (
  SELECT f[1] AS word, list_transform(f[2:], lambda c: CAST(c AS DOUBLE)) AS vec FROM parsed
  WHERE len(f) = 301 AND f[1] <> ''
    AND len(list_filter(f[2:], lambda c: NOT regexp_full_match(c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) = 0
)
SELECT word, max(vec) AS vec FROM ok GROUP BY word"""

# ---------------------------------------------------------------- keyword reports

_STOP = f"""stop AS (
  SELECT DISTINCT w AS word FROM (
    SELECT lower(trim(word)) AS w FROM stopword_lines UNION ALL SELECT unnest([{_quote(BUILTIN_STOPWORDS)}])
  ) WHERE w <> ''
)"""


def _keyword_conditions(keywords) -> list[tuple[str, str]]:
    """(selection condition over tokens/sentence/rec_ok_i, kind) per keyword, in list order."""
    out = []
    regex_i = 0
    for k in keywords:
        if k.startswith("regex:"):
            p = k[len("regex:"):]
            cond = (
                f"(len(list_filter(tokens, lambda t: regexp_matches(t, '(?i)^(?:{p})'))) > 0 "
                f"OR (contains(sentence, '{p.replace('_', ' ')}') AND rec_ok_{regex_i}))"
            )
            regex_i += 1
        elif "_" in k:
            cond = f"contains(' ' || sentence || ' ', ' {k.replace('_', ' ')} ')"
        else:
            cond = "(" + " AND ".join(f"list_contains(tokens, '{w}')" for w in k.split()) + ")"
        out.append((cond, k))
    return out


def _keyword_records(keywords, where: str, dims, source: str) -> tuple[str, tuple[str, ...]]:
    flags = []
    regex_i = 0
    for k in keywords:
        if k.startswith("regex:"):
            p = k[len("regex:"):]
            flags.append(f"len(list_filter({KW_VOCAB}, lambda t: regexp_matches(t, '(?i)^(?:{p})'))) > 0 AS rec_ok_{regex_i}")
            regex_i += 1
    extra = "".join(", " + f for f in flags) + "".join(f", {expr} AS {name}" for name, expr in dims)
    return f"""krecs AS (
  SELECT row_number() OVER () AS rid, record_id, user_id, ts, text{extra} FROM {source}
  WHERE {where}
)""", tuple(f"rec_ok_{i}" for i in range(regex_i))


_NOISE = "NOT regexp_matches(replace(term, ' ', ''), 'http|20&|://|%|/|=|\\^uri|\\.')"
_ALL_STOP = "NOT list_has_all((SELECT list(word) FROM stop), string_split(term, ' '))"
_EMOJI_FIRST = r"regexp_matches(t, '^[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}\x{2600}-\x{26FF}]')"
_EMOJI = f"({_EMOJI_FIRST} OR t IN ({_quote(EMOJI_SYMBOLS)}))"


def _report_sql(
    kind: str,
    keywords,
    bucket: tuple[str, str] | None = ("bucket", "week"),
    dims=(),
    freq_limit: int = 1,
    users_limit: int = 1,
    mode: str = "keywords",
    n: int = 1,
    drop_bad: bool = True,
    extra_where: str = "TRUE",
    source: str = "recs",
) -> str:
    """A trends or co-occurrence report over ``source`` (a CTE in the record layout)."""
    buckets = {"day": _day, "week": _week, "month": _month, "year": _year}
    all_dims = ([(bucket[0], buckets[bucket[1]]("ts"))] if bucket else []) + list(dims)
    where = [extra_where] + ([FLAGS_OK] if drop_bad else [])
    where += [f"{expr} IS NOT NULL" for _, expr in all_dims]
    conds = _keyword_conditions(keywords)
    record_kw = _record_match(KW_VOCAB, keywords) if keywords else "FALSE"
    if mode == "keywords":
        where.append(record_kw)
    elif mode == "emoji":
        where.append(f"(len(list_filter({KW_VOCAB}, lambda t: {_EMOJI_FIRST})) > 0 OR {record_kw})")
    krecs, flags = _keyword_records(keywords, " AND ".join(where), all_dims, source)
    names = [name for name, _ in all_dims]
    sents = _sentences("krecs", ("rid", "record_id", "user_id", "ts", *flags, *names))
    if kind == "trends":
        selections = " UNION ALL ".join(
            f"SELECT *, {i} AS k FROM sents2 WHERE {cond}" for i, (cond, _) in enumerate(conds)
        )
        part = "rid, k"
    elif mode == "keywords":
        selections = "SELECT *, 0 AS k FROM sents2 WHERE " + " OR ".join(c for c, _ in conds)
        part = "rid"
    elif mode == "emoji":
        selections = f"SELECT *, 0 AS k FROM sents2 WHERE len(list_filter(tokens, lambda t: {_EMOJI_FIRST})) > 0"
        part = None
    else:
        selections = "SELECT *, 0 AS k FROM sents2"
        part = None
    if part and mode == "keywords":
        kept = f"""SELECT * FROM (
    SELECT *, lead(sentence) OVER (PARTITION BY {part} ORDER BY sent_pos) AS next_sentence FROM selected
  ) WHERE next_sentence IS NULL OR NOT contains(next_sentence, sentence)"""
    else:
        kept = "SELECT * FROM selected"
    dim_cols = "".join(f", {d}" for d in names)
    if kind == "trends":
        cases = []
        for i, k in enumerate(keywords):
            if k.startswith("regex:"):
                p = k[len("regex:"):]
                cases.append(f"WHEN k = {i} AND regexp_matches(tokens[j + 1], '(?i)^(?:{p})') THEN tokens[j + 1]")
            else:
                words = k.replace("_", " ").split()
                window = " || ' ' || ".join(f"tokens[j + {m + 1}]" for m in range(len(words)))
                cases.append(
                    f"WHEN k = {i} AND j + {len(words)} <= len(tokens) AND {window} = '{' '.join(words)}' THEN '{' '.join(words)}'"
                )
        terms = f"""SELECT user_id{dim_cols}, CASE {' '.join(cases)} END AS term
  FROM (SELECT *, unnest(range(len(tokens))) AS j FROM kept)"""
    else:
        window = " || ' ' || ".join(f"tokens[j + {m + 1}]" for m in range(n))
        terms = f"""SELECT user_id{dim_cols}, {window} AS term
  FROM (SELECT *, unnest(range(greatest(len(tokens) - {n - 1}, 0))) AS j FROM kept)"""
    group = ", ".join(str(i + 2) for i in range(len(names)))
    return f"""WITH {RECORDS}, {krecs}, {sents}, {_STOP}, selected AS ({selections}
), kept AS ({kept}
), found AS ({terms}
)
SELECT term{dim_cols}, count(*) AS freq, count(DISTINCT user_id) AS users
FROM found
WHERE term IS NOT NULL AND {_ALL_STOP} AND {_NOISE}
GROUP BY 1{', ' + group if group else ''}
HAVING count(*) >= {freq_limit} AND count(DISTINCT user_id) >= {users_limit}"""


_SUBDIVISION = "CASE WHEN len(geo.subdivisions) > 0 THEN geo.subdivisions[1].name END"

WEEKLY_KEYWORD_TRENDS_SQL = _report_sql("trends", jobs.KEYWORDS, freq_limit=25, users_limit=25)
WEEKLY_CO_OCCURRENCE_SQL = _report_sql("co_occurrence", jobs.KEYWORDS, freq_limit=25, users_limit=25)
WEEKLY_CITY_TRENDS_SQL = _report_sql(
    "trends", jobs.KEYWORDS, ("week", "week"), [("city", "geo.city.name"), ("subdivision", _SUBDIVISION)], 5, 5
)
BRAND_WEEKLY_TRENDS_SQL = _report_sql(
    "trends", jobs.KEYWORDS, ("week", "week"), [("brand", "lower(trim(device_brand))")],
    extra_where="(lower(device_brand) IN ('velmora') OR regexp_matches(device_brand, '(?i)^tar'))",
)
COHORT_MONTHLY_CO_OCCURRENCE_SQL = _report_sql(
    "co_occurrence", jobs.KEYWORDS, ("month", "month"), freq_limit=2, users_limit=2,
    extra_where="user_id IN (SELECT DISTINCT lower(trim(member_uuid)) FROM cohort_members "
    "WHERE cohort = 'beta_testers' AND kind = 'user')",
)
LANGUAGE_DAILY_FOURGRAMS_SQL = _report_sql(
    "co_occurrence", (), ("day", "day"), [("languages", "array_to_string(enabled_languages, ',')")],
    mode="all", n=4, drop_bad=False,
)
EMOJI_FOURGRAMS_SQL = _report_sql("co_occurrence", jobs.KEYWORDS, mode="emoji", n=4)


def _mention_cases(keywords) -> str:
    cases = []
    for i, k in enumerate(keywords):
        if k.startswith("regex:"):
            p = k[len("regex:"):]
            cases.append(f"WHEN k = {i} AND regexp_matches(tokens[j + 1], '(?i)^(?:{p})') THEN tokens[j + 1]")
        else:
            words = k.replace("_", " ").split()
            window = " || ' ' || ".join(f"tokens[j + {m + 1}]" for m in range(len(words)))
            cases.append(
                f"WHEN k = {i} AND j + {len(words)} <= len(tokens) AND {window} = '{' '.join(words)}' THEN '{' '.join(words)}'"
            )
    return "CASE " + " ".join(cases) + " END"


KEYWORD_MENTIONS_SQL = f"""WITH {RECORDS}, {SENTENCES}
SELECT record_id, sent_pos, CAST(j AS INTEGER) AS pos, term FROM (
  SELECT record_id, sent_pos, j, {_mention_cases(jobs.KEYWORDS)} AS term
  FROM (SELECT *, unnest(range({len(jobs.KEYWORDS)})) AS k FROM sents2), LATERAL (SELECT unnest(range(len(tokens))) AS j)
) WHERE term IS NOT NULL"""

_LITERALS = [k.replace("_", " ") for k in jobs.KEYWORDS if not k.startswith("regex:")]
ATTRIBUTED_SENTENCES_SQL = f"""WITH {RECORDS}, {SENTENCES}
SELECT record_id, sent_pos,
       CASE {' '.join(f"WHEN contains(sentence, '{w}') THEN '{w}'" for w in _LITERALS)} ELSE 'query not found' END AS keyword
FROM sents2"""

EMOJI_SENTENCES_SQL = f"""WITH {RECORDS}, {SENTENCES}
SELECT record_id, sent_pos, sentence FROM sents2 WHERE len(list_filter(tokens, lambda t: {_EMOJI})) > 0"""

_COLLAPSE_RECS, _COLLAPSE_FLAGS = _keyword_records(jobs.KEYWORDS, _record_match(KW_VOCAB, jobs.KEYWORDS), (), "recs")
COLLAPSED_SENTENCES_SQL = f"""WITH {RECORDS}, {_COLLAPSE_RECS},
{_sentences("krecs", ("rid", "record_id", "user_id", "ts", *_COLLAPSE_FLAGS))}, selected AS (
  SELECT * FROM sents2 WHERE {" OR ".join(c for c, _ in _keyword_conditions(jobs.KEYWORDS))}
)
SELECT record_id, sent_pos, sentence FROM (
  SELECT *, lead(sentence) OVER (PARTITION BY rid ORDER BY sent_pos) AS next_sentence FROM selected
) WHERE next_sentence IS NULL OR NOT contains(next_sentence, sentence)"""

_FLAG_COLUMNS = (
    "has_personalization, implausible_use_count, possible_retry, possible_entire_model, "
    "possible_personalization, possible_corruption"
)
_ARCHIVE_AND_LIVE = f"""(
  SELECT record_id, user_id, ts, text, {_FLAG_COLUMNS} FROM recs
  WHERE received_day >= '2016-02-01' AND received_day <= '2016-03-31'
  UNION ALL
  SELECT lower(hex(fragment_id)), {_uuid('user_id')}, ended_at, text, {_FLAG_COLUMNS} FROM legacy_fragments
  WHERE ended_at >= TIMESTAMPTZ '2015-12-01 00:00:00+00' AND ended_at < TIMESTAMPTZ '2016-02-01 00:00:00+00'
) AS both_sides"""
ARCHIVE_LIVE_WEEKLY_TRENDS_SQL = _report_sql("trends", jobs.KEYWORDS, ("week", "week"), source=_ARCHIVE_AND_LIVE)

_VECTORS = "vecs AS (" + WORD_VECTORS_SQL + ")"

ATTACHED_VECTORS_SQL = f"""WITH {RECORDS}, {SENTENCES}, {_VECTORS}
SELECT record_id, sent_pos, CAST(j AS INTEGER) AS pos, tokens[j + 1] AS word, vecs.vec
FROM (SELECT record_id, sent_pos, tokens, unnest(range(len(tokens))) AS j FROM sents2) t
JOIN vecs ON vecs.word = t.tokens[t.j + 1]"""

_SEEDS = ", ".join(
    f"('{concept}', '{w}')" for concept, words in DEFAULT_CONCEPTS.items() for w in words
)
SEED_CENTROIDS_SQL = f"""WITH {_VECTORS}, seeds(concept, word) AS (VALUES {_SEEDS}),
comps AS (
  SELECT concept, i, avg(vec[i]) AS v
  FROM (SELECT concept, vec, unnest(range(1, len(vec) + 1)) AS i FROM seeds JOIN vecs USING (word))
  GROUP BY concept, i
)
SELECT c.concept, coalesce(m.vec, list_transform(range(300), lambda x: 0.0::DOUBLE)) AS vec
FROM (SELECT DISTINCT concept FROM seeds) c
LEFT JOIN (SELECT concept, list(v ORDER BY i) AS vec FROM comps GROUP BY concept) m USING (concept)"""

_EMOTICONS = _quote(EMOTICON_WORDS)
EMBEDDED_SENTENCES_SQL = f"""WITH {RECORDS}, ridrecs AS (SELECT row_number() OVER () AS rid, * FROM recs),
{_sentences("ridrecs", ("rid", "record_id", "user_id"))}, {EXTRA_STOP}, {_VECTORS},
toks AS (SELECT rid, sent_pos, unnest(tokens) AS tok FROM sents2),
counted AS (
  SELECT rid, sent_pos, tok FROM toks
  WHERE (regexp_matches(tok, '^[\\p{{L}}\\p{{Nd}}_-]+$') OR tok IN ({_EMOTICONS}))
    AND tok NOT IN (SELECT word FROM extra_stop)
),
looked AS (
  SELECT rid, sent_pos, CASE WHEN starts_with(tok, '-') THEN -1.0 ELSE 1.0 END AS sign, vecs.vec
  FROM counted JOIN vecs ON vecs.word = regexp_replace(tok, '^-', '')
),
comps AS (
  SELECT rid, sent_pos, i, sum(sign * vec[i]) AS s, count(*) AS n
  FROM (SELECT *, unnest(range(1, len(vec) + 1)) AS i FROM looked) GROUP BY rid, sent_pos, i
),
means AS (SELECT rid, sent_pos, max(n) AS n_words, list(s / n ORDER BY i) AS vec FROM comps GROUP BY rid, sent_pos)
SELECT s.record_id, s.sent_pos, CAST(coalesce(m.n_words, 0) AS INTEGER) AS n_words,
       coalesce(m.vec, list_transform(range(300), lambda x: 0.0::DOUBLE)) AS vec
FROM sents2 s LEFT JOIN means m USING (rid, sent_pos)"""
