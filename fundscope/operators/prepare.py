"""Record cleaning, imputation, match keys and derived funding features.

Everything here is a narrow projection: no shuffle, one pass, and all of it
compiles into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions.numbers import parse_float_text
from fundscope.functions.text import (WS, clean_text, is_blank, normalize_domain,
                                      normalize_name, strip_ws)

STATUSES = ["operating", "acquired", "closed", "ipo"]

COMPANY_FIELDS = ["name", "legal_name", "domain", "industry", "sub_industry", "country",
                  "state", "city", "founding_year", "operating_status", "short_description",
                  "long_description", "employee_count_range", "total_funding_usd",
                  "funding_rounds_count", "is_active"]

INT_TEXT = rf"^{WS}*[+-]?[0-9]+(_[0-9]+)*{WS}*$"


def _current_year() -> Column:
    return F.year(F.current_date())


def _as_of(as_of_year: int | None) -> Column:
    return F.lit(as_of_year) if as_of_year is not None else _current_year()


def _parse_int(col: Column, default: int) -> Column:
    """Integer text with white space around it, as a wide decimal; else ``default``."""
    digits = F.regexp_replace(strip_ws(col), "_", "")
    value = digits.try_cast("decimal(38,0)")
    ok = col.rlike(INT_TEXT) & value.isNotNull()
    return F.when(ok, value).otherwise(F.lit(default).cast("decimal(38,0)"))


def _fits_int(col: Column) -> Column:
    return (col >= F.lit(-(2 ** 31))) & (col <= F.lit(2 ** 31 - 1))


def clean_records(records: DataFrame, keep: tuple[str, ...] = (),
                  wide: bool = False) -> DataFrame:
    """Default, trim and coerce raw company records; every row is kept.

    ``keep`` names extra input columns to carry along (such as ``batch_id``).
    With ``wide`` the result also has ``_founding_year_wide`` and
    ``_rounds_wide``, the parsed integers before narrowing to 32 bits, so that
    validation can reject values outside that range.
    """
    def blank_or(col: str, default: Column) -> Column:
        c = F.col(col)
        return strip_ws(F.when(is_blank(c), default).otherwise(c))

    name = blank_or("name", F.lit("Unknown Startup"))
    short = blank_or("short_description", F.lit(""))
    status = F.lower(F.col("operating_status"))
    status = F.when(status.isin(*STATUSES), status).otherwise(F.lit("operating"))
    year_wide = _parse_int(F.col("founding_year"), 2018)
    rounds_wide = _parse_int(F.col("funding_rounds_count"), 0)
    out = records.select(
        "*",
        name.alias("_name"),
        short.alias("_short"),
        status.alias("_status"),
        year_wide.alias("_founding_year_wide"),
        rounds_wide.alias("_rounds_wide"),
    )
    cleaned = out.select(
        "seq", *keep,
        F.col("_name").alias("name"),
        blank_or("legal_name", F.col("_name")).alias("legal_name"),
        blank_or("domain", F.lit("")).alias("domain"),
        blank_or("industry", F.lit("Technology")).alias("industry"),
        blank_or("sub_industry", F.lit("General")).alias("sub_industry"),
        blank_or("country", F.lit("Unknown")).alias("country"),
        blank_or("state", F.lit("Unknown")).alias("state"),
        blank_or("city", F.lit("Unknown")).alias("city"),
        F.col("_founding_year_wide").try_cast("int").alias("founding_year"),
        F.col("_status").alias("operating_status"),
        F.col("_short").alias("short_description"),
        blank_or("long_description", F.col("_short")).alias("long_description"),
        blank_or("employee_count_range", F.lit("1-10")).alias("employee_count_range"),
        parse_float_text(F.col("total_funding_usd"), 0.0).alias("total_funding_usd"),
        F.col("_rounds_wide").try_cast("int").alias("funding_rounds_count"),
        F.coalesce(F.col("is_active"), F.col("_status") == "operating").alias("is_active"),
        "_founding_year_wide", "_rounds_wide",
    )
    return cleaned if wide else cleaned.drop("_founding_year_wide", "_rounds_wide")


CLEAN_COLUMNS = ["seq"] + COMPANY_FIELDS


def impute_companies(startups: DataFrame) -> DataFrame:
    """Fill only NULLs of stored company rows with analysis defaults."""
    short = F.coalesce(F.col("short_description"), F.lit(""))
    return startups.select(
        "startup_id", "name",
        F.coalesce(F.col("legal_name"), F.col("name")).alias("legal_name"),
        F.coalesce(F.col("domain"), F.lit("")).alias("domain"),
        "industry",
        F.coalesce(F.col("sub_industry"), F.lit("General")).alias("sub_industry"),
        F.coalesce(F.col("country"), F.lit("Unknown")).alias("country"),
        "state",
        F.coalesce(F.col("city"), F.lit("Unknown")).alias("city"),
        F.coalesce(F.col("founding_year"), F.lit(2018)).alias("founding_year"),
        "operating_status",
        short.alias("short_description"),
        F.coalesce(F.col("long_description"), short).alias("long_description"),
        F.coalesce(F.col("employee_count_range"), F.lit("1-10")).alias("employee_count_range"),
        F.coalesce(F.col("total_funding_usd"), F.lit(0).cast("decimal(18,2)"))
        .alias("total_funding_usd"),
        F.coalesce(F.col("funding_rounds_count"), F.lit(0)).alias("funding_rounds_count"),
        "is_active", "created_at", "updated_at",
    )


def feature_columns(total: Column, rounds: Column, founding_year: Column,
                    as_of_year: int | None = None) -> list[Column]:
    """years_active, funding_per_round, annual_funding_velocity, log_total_funding."""
    total = total.cast("double")
    years = F.greatest(_as_of(as_of_year) - founding_year, F.lit(1)).cast("int")
    per_round = F.when(rounds > 0, total / rounds).otherwise(F.lit(0.0))
    velocity = total / years
    log_total = F.when((total > -1) & ~F.isnan(total), F.log1p(total))
    return [years.alias("years_active"), per_round.alias("funding_per_round"),
            velocity.alias("annual_funding_velocity"), log_total.alias("log_total_funding")]


def status_flag_columns(status: Column) -> list[Column]:
    """is_closed, is_acquired, is_ipo, is_operating as 0/1 (exact, case-sensitive)."""
    return [F.coalesce((status == F.lit(w)).cast("int"), F.lit(0)).alias(f"is_{w}")
            for w in ["closed", "acquired", "ipo", "operating"]]


def funding_features(startups: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Derived funding features per stored company, after imputation."""
    imp = impute_companies(startups)
    return imp.select("startup_id", *feature_columns(
        F.col("total_funding_usd"), F.col("funding_rounds_count"), F.col("founding_year"),
        as_of_year))


def status_flags(startups: DataFrame) -> DataFrame:
    return startups.select("startup_id", *status_flag_columns(F.col("operating_status")))


def processed_companies(startups: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Imputed stored rows plus funding features and status flags."""
    imp = impute_companies(startups).drop("created_at", "updated_at")
    return imp.select("*", *feature_columns(
        F.col("total_funding_usd"), F.col("funding_rounds_count"), F.col("founding_year"),
        as_of_year), *status_flag_columns(F.col("operating_status")))


def clean_text_columns(startups: DataFrame) -> DataFrame:
    """Cleaned short and long descriptions per company."""
    return startups.select(
        "startup_id",
        clean_text(F.col("short_description")).alias("cleaned_short_description"),
        clean_text(F.col("long_description")).alias("cleaned_long_description"))


def domain_keys(startups: DataFrame) -> DataFrame:
    return startups.select("startup_id", "domain",
                           normalize_domain(F.col("domain")).alias("normalized_domain"))


def name_keys(startups: DataFrame) -> DataFrame:
    return startups.select("startup_id", "name",
                           normalize_name(F.col("name")).alias("normalized_name"))


def transform_records(records: DataFrame, as_of_year: int | None = None,
                      keep_all: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean, add match keys, derive funding features and clean text; keeps every row.

    With ``keep_all`` every cleaned column (and the wide integer helpers) is
    kept, which is what the load jobs need; ``keep`` carries extra input
    columns along.
    """
    cleaned = clean_records(records, keep=keep, wide=keep_all)
    derived = cleaned.select(
        "*",
        normalize_domain(F.col("domain")).alias("normalized_domain"),
        normalize_name(F.col("name")).alias("normalized_name"),
        *feature_columns(F.col("total_funding_usd"), F.col("funding_rounds_count"),
                         F.col("founding_year"), as_of_year),
        clean_text(F.col("short_description")).alias("cleaned_short_description"),
        clean_text(F.col("long_description")).alias("cleaned_long_description"),
    )
    if keep_all:
        return derived
    return derived.select(
        "seq", "name", "domain", "operating_status", "founding_year", "total_funding_usd",
        "funding_rounds_count", "is_active", "normalized_domain", "normalized_name",
        "years_active", "funding_per_round", "annual_funding_velocity", "log_total_funding",
        "cleaned_short_description", "cleaned_long_description")


_YEARS = "greatest(year(current_date) - coalesce(founding_year, 2018), 1)"
_FUNDING = "coalesce(total_funding_usd, 0)::DOUBLE"
_ROUNDS = "coalesce(funding_rounds_count, 0)"

IMPUTE_COMPANIES_SQL = """
SELECT startup_id, name, coalesce(legal_name, name) AS legal_name, coalesce(domain, '') AS domain,
       industry, coalesce(sub_industry, 'General') AS sub_industry,
       coalesce(country, 'Unknown') AS country, state, coalesce(city, 'Unknown') AS city,
       coalesce(founding_year, 2018) AS founding_year, operating_status,
       coalesce(short_description, '') AS short_description,
       coalesce(long_description, short_description, '') AS long_description,
       coalesce(employee_count_range, '1-10') AS employee_count_range,
       coalesce(total_funding_usd, 0)::DECIMAL(18,2) AS total_funding_usd,
       coalesce(funding_rounds_count, 0) AS funding_rounds_count, is_active, created_at, updated_at
FROM startups
"""

STATUS_FLAGS_SQL = """
SELECT startup_id,
       coalesce((operating_status = 'closed')::INTEGER, 0) AS is_closed,
       coalesce((operating_status = 'acquired')::INTEGER, 0) AS is_acquired,
       coalesce((operating_status = 'ipo')::INTEGER, 0) AS is_ipo,
       coalesce((operating_status = 'operating')::INTEGER, 0) AS is_operating
FROM startups
"""

FUNDING_FEATURES_SQL = f"""
SELECT startup_id, {_YEARS}::INTEGER AS years_active,
       CASE WHEN {_ROUNDS} > 0 THEN {_FUNDING} / {_ROUNDS} ELSE 0.0 END AS funding_per_round,
       {_FUNDING} / {_YEARS} AS annual_funding_velocity,
       ln(1 + {_FUNDING}) AS log_total_funding
FROM startups
"""

PROCESSED_COMPANIES_SQL = f"""
WITH i AS ({IMPUTE_COMPANIES_SQL}), f AS ({FUNDING_FEATURES_SQL}), s AS ({STATUS_FLAGS_SQL})
SELECT i.* EXCLUDE (created_at, updated_at), f.* EXCLUDE (startup_id), s.* EXCLUDE (startup_id)
FROM i JOIN f USING (startup_id) JOIN s USING (startup_id)
"""

LOW_VELOCITY_FLAG_SQL = f"""
SELECT startup_id, {_FUNDING} / {_YEARS} AS annual_funding_velocity,
       {_FUNDING} / {_YEARS} < 100000 AS low_velocity
FROM startups
"""

_CLEAN = ("trim(regexp_replace(regexp_replace(lower(coalesce({c}, '')), "
          "'[^\\p{{L}}\\p{{N}}_\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]', ' ', 'g'), "
          "'[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}]+', ' ', 'g'))")

CLEAN_TEXT_SQL = f"""
SELECT startup_id, {_CLEAN.format(c='short_description')} AS cleaned_short_description,
       {_CLEAN.format(c='long_description')} AS cleaned_long_description
FROM startups
"""

NORMALIZE_DOMAIN_SQL = """
SELECT startup_id, domain,
       CASE WHEN domain IS NULL OR domain = '' THEN '' ELSE
         split_part(regexp_replace(
           regexp_replace(lower(domain), '^[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+|[\\s\\p{Z}\\x{85}\\x{1c}-\\x{1f}]+$', '', 'g'),
           '^https?://(www\\.)?', ''), '/', 1) END AS normalized_domain
FROM startups
"""
