"""Explicit schemas of the stored and landed tables.

Schemas are Spark DDL strings.  Scans always pass one, so a file written with a
drifting type fails fast instead of being silently re-inferred on every
executor.
"""

from __future__ import annotations

STARTUPS = (
    "startup_id BIGINT, name STRING, legal_name STRING, domain STRING, industry STRING, "
    "sub_industry STRING, country STRING, state STRING, city STRING, founding_year INT, "
    "operating_status STRING, short_description STRING, long_description STRING, "
    "employee_count_range STRING, total_funding_usd DECIMAL(18,2), funding_rounds_count INT, "
    "is_active BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP")

INVESTORS = (
    "investor_id BIGINT, name STRING, investor_type STRING, country STRING, city STRING, "
    "investment_stage_preference STRING, total_investments_count INT, created_at TIMESTAMP, "
    "updated_at TIMESTAMP")

FUNDING_ROUNDS = (
    "round_id BIGINT, startup_id BIGINT, round_type STRING, amount_raised_usd DECIMAL(18,2), "
    "pre_money_valuation_usd DECIMAL(18,2), post_money_valuation_usd DECIMAL(18,2), "
    "funding_date DATE, source_url STRING, created_at TIMESTAMP, updated_at TIMESTAMP")

STARTUP_INVESTORS = (
    "startup_investor_id BIGINT, startup_id BIGINT, investor_id BIGINT, round_id BIGINT, "
    "is_lead_investor BOOLEAN, investment_amount_usd DECIMAL(18,2), created_at TIMESTAMP")

LINK_WRITES = (
    "write_id BIGINT, startup_id BIGINT, investor_id BIGINT, round_id BIGINT, "
    "is_lead_investor BOOLEAN, investment_amount_usd DECIMAL(18,2), written_at TIMESTAMP")

FEED_PAYLOADS = (
    "payload_id BIGINT, source STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, payload STRING")

COMPANY_PAGES = (
    "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING")

LANDED_RECORDS = (
    "seq BIGINT, batch_id BIGINT, extracted_at TIMESTAMP, landed_at TIMESTAMP, source STRING, "
    "source_url STRING, name STRING, legal_name STRING, domain STRING, industry STRING, "
    "sub_industry STRING, country STRING, state STRING, city STRING, founding_year STRING, "
    "operating_status STRING, short_description STRING, long_description STRING, "
    "employee_count_range STRING, total_funding_usd STRING, funding_rounds_count STRING, "
    "is_active BOOLEAN")

SCRAPING_LOGS = (
    "log_id BIGINT, source_name STRING, target_url STRING, status STRING, records_scraped INT, "
    "error_message STRING, scraped_at TIMESTAMP")

ETL_RUNS = (
    "run_id BIGINT, started_at TIMESTAMP, completed_at TIMESTAMP, records_extracted INT, "
    "records_transformed INT, records_inserted INT, records_updated INT, duplicates_skipped INT, "
    "failed_records INT, execution_time STRING, status STRING, source STRING, error_message STRING")

LANDED_DEALS = (
    "deal_id BIGINT, landed_at TIMESTAMP, company_name STRING, industry STRING, country STRING, "
    "round_type STRING, amount_raised_usd DECIMAL(18,2), pre_money_valuation_usd DECIMAL(18,2), "
    "post_money_valuation_usd DECIMAL(18,2), funding_date DATE, source_url STRING, "
    "investors ARRAY<STRUCT<name: STRING, investor_type: STRING, country: STRING>>")

COMPANY_CSV = "file_id BIGINT, file_name STRING, landed_at TIMESTAMP, content STRING"

TEXT_ANALYSIS = (
    "analysis_id BIGINT, startup_id BIGINT, sentiment_score DECIMAL(5,4), sentiment_label STRING, "
    "extracted_keywords ARRAY<STRING>, extracted_topics ARRAY<STRING>, summary_text STRING, "
    "processed_at TIMESTAMP")

PREDICTIONS = (
    "prediction_id BIGINT, startup_id BIGINT, model_name STRING, model_version STRING, "
    "predicted_status STRING, failure_probability DECIMAL(5,4), cluster_id INT, "
    "cluster_label STRING, prediction_timestamp TIMESTAMP")

TABLES: dict[str, str] = {
    "startups": STARTUPS,
    "investors": INVESTORS,
    "funding_rounds": FUNDING_ROUNDS,
    "startup_investors": STARTUP_INVESTORS,
    "link_writes": LINK_WRITES,
    "feed_payloads": FEED_PAYLOADS,
    "company_pages": COMPANY_PAGES,
    "landed_records": LANDED_RECORDS,
    "hot_records": LANDED_RECORDS,
    "landed_deals": LANDED_DEALS,
    "company_csv": COMPANY_CSV,
    "scraping_logs": SCRAPING_LOGS,
    "etl_runs": ETL_RUNS,
    "text_analysis": TEXT_ANALYSIS,
    "predictions": PREDICTIONS,
}
