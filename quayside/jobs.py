"""Runnable jobs: each takes a session and the folder holding the bronze tables.

A job reads the tables it needs from ``base``, runs its plan on Spark and returns
the result as a DataFrame; jobs that maintain tables write them under a new run
folder in the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import cleanse
from quayside.functions.dates import month_id
from quayside.operators import quality
from quayside import schemas
from quayside.plans import approx, campaigns, contact_history, ingest, marts, pipeline, reports, shred, state_log
from quayside.sources import jdbc
from quayside.session import run_folder
from quayside.sources.store import TableStore
from quayside.plans import warehouse
from quayside.plans.warehouse import REPORT_AS_OF, Warehouse
from quayside.plans import messages as messages_plan
from quayside.sources.tables import CHANGE_EXTRACTS, read_current, read_source, table_path
from quayside.streaming import messages as streaming


# ---- reference data and star schema ------------------------------------------
def load_error_code_seed(spark: SparkSession, base: str) -> DataFrame:
    """Replace the provider error-code lookup with every row of its source."""
    return Warehouse(spark, base).load_error_code_seed()


def load_template_price_seed(spark: SparkSession, base: str) -> DataFrame:
    """Replace the per-market template rate card with every row of its source."""
    return Warehouse(spark, base).load_template_price_seed()


def once_time_setup(spark: SparkSession, base: str) -> DataFrame:
    """Load both lookups and the 2010-2030 calendar; report each table's row count."""
    return Warehouse(spark, base).once_time_setup()


def build_dim_account(spark: SparkSession, base: str) -> DataFrame:
    """Merge accounts into the account dimension (name and updated_at change with updated_at)."""
    return Warehouse(spark, base).build_dim_account()


def build_dim_user(spark: SparkSession, base: str) -> DataFrame:
    """Merge agents into the user dimension (profile fields change with updated_at)."""
    return Warehouse(spark, base).build_dim_user()


def build_dim_account_user(spark: SparkSession, base: str) -> DataFrame:
    """Merge memberships keyed by (account, agent); active_at keeps its first value."""
    return Warehouse(spark, base).build_dim_account_user()


def build_dim_contact(spark: SparkSession, base: str) -> DataFrame:
    """Merge the current version of every contact into the contact dimension."""
    return Warehouse(spark, base).build_dim_contact()


def build_dim_channel_whatsapp(spark: SparkSession, base: str) -> DataFrame:
    """Merge WhatsApp channels; phone number and updated_at always refresh."""
    return Warehouse(spark, base).build_dim_channel_whatsapp()


def build_dim_inbox(spark: SparkSession, base: str) -> DataFrame:
    """Merge inboxes; name and channel type change with updated_at."""
    return Warehouse(spark, base).build_dim_inbox()


def build_dim_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Merge campaigns; title and status always refresh."""
    return Warehouse(spark, base).build_dim_campaign()


def build_dim_ws_template(spark: SparkSession, base: str) -> DataFrame:
    """Shred channels' template lists into one template row per id."""
    return Warehouse(spark, base).build_dim_ws_template()


def infer_missing_templates(spark: SparkSession, base: str) -> DataFrame:
    """The template dimension plus templates that messages name but no channel lists."""
    return Warehouse(spark, base).template_dimension()


def build_fct_message(spark: SparkSession, base: str) -> DataFrame:
    """Merge the last 30 days of messages, with contact, campaign, template, media and error code."""
    return Warehouse(spark, base).build_fct_message()


def build_fct_conversation(spark: SparkSession, base: str) -> DataFrame:
    """Merge current conversations; status and updated_at change only with the status."""
    return Warehouse(spark, base).build_fct_conversation()


def build_fct_account_agg(spark: SparkSession, base: str) -> DataFrame:
    """Twelve account measures for the UTC day of the reporting time, replacing that day's partition."""
    return Warehouse(spark, base).build_fct_account_agg()


def build_fct_active_users_daily(spark: SparkSession, base: str) -> DataFrame:
    """Dense agent x account x business-day activity through the reporting day."""
    return Warehouse(spark, base).build_fct_active_users_daily()


def build_fct_active_users_cumulated(spark: SparkSession, base: str) -> DataFrame:
    """Daily, weekly and monthly agent activity flags with 31-day histories, as one load."""
    return Warehouse(spark, base).build_fct_active_users_cumulated()


def star_schema_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Build the whole star schema in dependency order; report each table's row count."""
    return Warehouse(spark, base).star_schema_refresh()


DAILY_RUNS = [datetime(2024, 3, day, 16, 0, 0) for day in (29, 30, 31)]


def star_schema_daily_runs(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the star schema on three days in a row from its stored tables; report what it holds at the end."""
    return warehouse.stored_changes(warehouse.daily_runs(spark, base, run_folder(spark, "daily"), DAILY_RUNS))


# ---- marts --------------------------------------------------------------------
def cube_account(spark: SparkSession, base: str) -> DataFrame:
    """The reporting day's account measures with the account name."""
    return Warehouse(spark, base).cube_account()


def cube_active_users_today(spark: SparkSession, base: str) -> DataFrame:
    """Agent activity of the latest day from the latest load."""
    return Warehouse(spark, base).cube_active_users_today()


def cube_active_users_cumulated(spark: SparkSession, base: str) -> DataFrame:
    """Cumulated agent activity of the latest load."""
    return Warehouse(spark, base).cube_active_users_cumulated()


def cube_ws_template_status(spark: SparkSession, base: str) -> DataFrame:
    """Per template and UTC day: delivery status counts, failures and billable cost."""
    wh = Warehouse(spark, base, materialize_current=True)
    wh.template_dimension()
    return wh.cube_ws_template_status()


def stg_dim_account(spark: SparkSession, base: str) -> DataFrame:
    """Serve account ids and names."""
    return Warehouse(spark, base).stg_dim_account()


def stg_dim_user(spark: SparkSession, base: str) -> DataFrame:
    """Serve agent ids, names, email and type."""
    return Warehouse(spark, base).stg_dim_user()


def mart_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the star schema with all messages, then rebuild the six marts from it; report row counts."""
    wh = Warehouse(spark, base, message_lookback=None)
    wh.star_schema_refresh()
    return wh.mart_refresh()


# ---- reports over current versions ------------------------------------------------
def _cur(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_current(spark, base, name)


def _src(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_source(spark, base, name)


def latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every message."""
    return _cur(spark, base, "messages")


def account_daily_activity_series(spark: SparkSession, base: str) -> DataFrame:
    """A dense daily series of message measures per account over the loaded quarter."""
    return reports.account_daily_activity_series(_cur(spark, base, "messages"), _cur(spark, base, "support_conversations"))


def failed_messages_by_error(spark: SparkSession, base: str) -> DataFrame:
    """Failed outgoing messages per account, day and provider error code."""
    return reports.failed_messages_by_error(_cur(spark, base, "messages"), _src(spark, base, "error_codes"))


def _unscoped_message_rows(spark: SparkSession, base: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse(spark, base, materialize_current=True)
    return wh, wh.message_rows(None)


def template_delivery_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per template over the whole period: how its messages progressed."""
    wh, rows = _unscoped_message_rows(spark, base)
    return reports.template_delivery_funnel(rows, wh.template_dimension())


def template_cost_by_market_month(spark: SparkSession, base: str) -> DataFrame:
    """Template spend per rate-card market and month."""
    wh, rows = _unscoped_message_rows(spark, base)
    return reports.template_cost_by_market_month(rows, wh.template_dimension(), wh.contact_markets())


def contact_rate_market(spark: SparkSession, base: str) -> DataFrame:
    """Each contact's rate-card market by longest dialling-code prefix."""
    markets = marts.contact_markets(_cur(spark, base, "contacts"), _src(spark, base, "template_prices"))
    return markets.select("contact_id", "phone_number", "market", "matched_code")


def agent_weekly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Each agent's outgoing messages, contacts and active days per business week."""
    return reports.agent_weekly_activity(_cur(spark, base, "messages"), _cur(spark, base, "support_conversations"))


def monthly_active_agents(spark: SparkSession, base: str) -> DataFrame:
    """Active agents per account and business month against the membership."""
    return reports.monthly_active_agents(
        _cur(spark, base, "messages"), _cur(spark, base, "support_conversations"), _src(spark, base, "account_users")
    )


def conversation_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Current conversations per account, inbox and status."""
    return reports.conversation_status_summary(_cur(spark, base, "support_conversations"))


def agent_contact_reach_31d(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct contacts over 31 days next to the sum of daily counts."""
    return reports.agent_contact_reach_31d(
        _src(spark, base, "account_users"), _cur(spark, base, "messages"), _cur(spark, base, "support_conversations"),
        REPORT_AS_OF,
    )


def dormant_agents(spark: SparkSession, base: str) -> DataFrame:
    """Memberships without outgoing messages in the last 30 business days."""
    return reports.dormant_agents(
        _src(spark, base, "account_users"), _cur(spark, base, "messages"), _cur(spark, base, "support_conversations"),
        REPORT_AS_OF,
    )


def media_share_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of messages with attachments per account and day."""
    return reports.media_share_daily(_cur(spark, base, "messages"), _src(spark, base, "attachments"))


def orphan_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Failure counts of seven referential checks."""
    return reports.orphan_rows_report(
        _cur(spark, base, "messages"),
        _cur(spark, base, "support_conversations"),
        _cur(spark, base, "contacts"),
        _src(spark, base, "inboxes"),
        _src(spark, base, "channel_whatsapp"),
        _src(spark, base, "attachments"),
        _src(spark, base, "account_users"),
    )


def duplicate_versions_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows, ids, versioned ids and whole-row copies of each change extract."""
    parts = [reports.duplicate_versions_profile(n, _src(spark, base, n)) for n in CHANGE_EXTRACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per change extract and load day, rows that arrived more than a day late."""
    parts = [reports.late_arrival_profile(n, _src(spark, base, n)) for n in CHANGE_EXTRACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def top_accounts_by_outgoing_month(spark: SparkSession, base: str) -> DataFrame:
    """The ten accounts sending most outgoing messages in each month."""
    return reports.top_accounts_by_outgoing_month(_cur(spark, base, "messages"))


def busiest_conversations(spark: SparkSession, base: str) -> DataFrame:
    """The hundred conversations with the most messages."""
    return reports.busiest_conversations(_cur(spark, base, "messages"), _cur(spark, base, "support_conversations"))


def template_catalog_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Template ids listed more than once across channels."""
    return reports.template_catalog_conflicts(_src(spark, base, "channel_whatsapp"))


def contacts_without_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Per account, contacts that never had a conversation."""
    return reports.contacts_without_conversations(_cur(spark, base, "contacts"), _cur(spark, base, "support_conversations"))


def campaign_message_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign: messages by delivery outcome and contacts reached."""
    return reports.campaign_message_outcomes(
        _cur(spark, base, "messages"), _cur(spark, base, "support_conversations"), _src(spark, base, "campaigns")
    )


def inbox_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    """Incoming messages per inbox and business hour."""
    return reports.inbox_hourly_load(_cur(spark, base, "messages"))


def message_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Status changes between captured message versions per day."""
    return reports.message_status_transitions(_src(spark, base, "messages"))


def first_response_time(spark: SparkSession, base: str) -> DataFrame:
    """Per account and day, how long contacts waited for the first agent reply."""
    return reports.first_response_time(_cur(spark, base, "messages"), _cur(spark, base, "support_conversations"))


def agent_first_reply_sla(spark: SparkSession, base: str) -> DataFrame:
    """Per replying agent and business day: first replies and how many came within 5, 15 and 60 minutes."""
    return reports.agent_first_reply_sla(_cur(spark, base, "messages"), _cur(spark, base, "support_conversations"))


def service_window_usage(spark: SparkSession, base: str) -> DataFrame:
    """Outgoing messages inside versus outside the contact's 24-hour service window."""
    return reports.service_window_usage(_cur(spark, base, "messages"), _cur(spark, base, "support_conversations"))


LOG_FIRST_DAY = date(2023, 12, 12)


def agent_workload_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per account, business day and agent: open conversations at the day's end, and the account's spread."""
    return state_log.agent_workload_balance(_src(spark, base, "conversation_changes"), LOG_FIRST_DAY, REPORT_AS_OF.date())


def inbox_backlog_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per inbox and business day: open conversations at the day's end and the longest wait for an agent."""
    return state_log.inbox_backlog_daily(_src(spark, base, "conversation_changes"), LOG_FIRST_DAY, REPORT_AS_OF.date())


def conversation_resolution_report(spark: SparkSession, base: str) -> DataFrame:
    """Per inbox and business month: conversations resolved and reopened, and the hours to a first resolution."""
    return state_log.conversation_resolution_report(_src(spark, base, "conversation_changes"))


def contact_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per contact: first and last message, conversations, templates received and replies to campaigns."""
    return contact_history.contact_lifetime_summary(
        _cur(spark, base, "contacts"), _cur(spark, base, "support_conversations"), _cur(spark, base, "messages")
    )


def message_error_codes(spark: SparkSession, base: str) -> DataFrame:
    """The provider error of every message that has one, with code and type."""
    return reports.message_error_codes(_cur(spark, base, "messages"), _src(spark, base, "error_codes"))


def message_template_params(spark: SparkSession, base: str) -> DataFrame:
    """Template parameters of template messages as typed columns."""
    return shred.message_template_params(_cur(spark, base, "messages"))


# ---- cleansing and quality ------------------------------------------------------
def clean_text_columns(spark: SparkSession, base: str) -> DataFrame:
    """Contact text with null-like values removed, trimmed and upper-cased."""
    contacts = _cur(spark, base, "contacts")
    cols = ["name", "email", "phone_number", "location", "country_code"]
    return cleanse.clean_text_columns(contacts, cols).select("id", *cols)


def coerce_columns(spark: SparkSession, base: str) -> DataFrame:
    """Message campaign id, private flag and status coerced with defaults."""
    return shred.coerce_message_fields(_cur(spark, base, "messages"))


def convert_units(spark: SparkSession, base: str) -> DataFrame:
    """Message times as epoch seconds, text, ISO load day and date key."""
    return shred.render_message_times(_cur(spark, base, "messages"), REPORT_AS_OF)


def fill_sentinels(spark: SparkSession, base: str) -> DataFrame:
    """Current messages with every NULL replaced by its type's sentinel."""
    return cleanse.fill_sentinels(_cur(spark, base, "messages"))


def campaign_date_keys(spark: SparkSession, base: str) -> DataFrame:
    """Calendar keys of every campaign's creation and schedule days, with the fixed key for unknown dates."""
    keys = {f"{c}_date_id": cleanse.date_key_or_unknown(F.col(f"{c}_at")) for c in ("created", "scheduled")}
    return _src(spark, base, "campaigns").select("id", *[key.alias(name) for name, key in keys.items()])


def drop_null_columns(spark: SparkSession, base: str) -> DataFrame:
    """Attachments without the columns that are NULL in every row."""
    return quality.drop_null_columns(_src(spark, base, "attachments"))


# ---- backfills, checks and approximate reports ---------------------------------
def backfill_account_agg(spark: SparkSession, base: str) -> DataFrame:
    """Account measures for every day of the loaded quarter, one partition per day."""
    return Warehouse(spark, base).backfill_account_agg(reports.PERIOD_START, reports.PERIOD_END)


def backfill_active_users_cumulated(spark: SparkSession, base: str) -> DataFrame:
    """Cumulated agent activity as each business day of March would have produced it."""
    last = REPORT_AS_OF.date()
    days = [last.replace(day=d) for d in range(1, last.day + 1)]
    return Warehouse(spark, base).backfill_active_users_cumulated(days)


def check_not_null_rules(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the star schema and count violations of the 33 not-null rules."""
    wh = Warehouse(spark, base)
    wh.star_schema_refresh()
    return wh.check_not_null_rules()


def approx_active_contacts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct incoming contacts per account and day (HyperLogLog sketches)."""
    return approx.approx_active_contacts_daily(_cur(spark, base, "messages"))


def approx_conversation_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median and 90th percentile conversation length per account."""
    return approx.approx_conversation_length_quantiles(_cur(spark, base, "messages"), _cur(spark, base, "support_conversations"))


def approx_top_templates(spark: SparkSession, base: str) -> DataFrame:
    """Template names used by at least 1% of template messages, with counts."""
    return approx.approx_top_templates(_cur(spark, base, "messages"))


# ---- ingest ---------------------------------------------------------------------
SNAPSHOT_AS_OF = datetime(2024, 4, 1, 0, 20, 0)
RESUME_START = datetime(2024, 3, 29, 0, 0, 0)
RESUME_STOP = (datetime(2024, 3, 30, 6, 0, 0), datetime(2024, 3, 30, 12, 0, 0))


def ingest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot-load accounts into bronze, stamped with load day and local load time."""
    store = TableStore(spark, run_folder(spark, "bronze"))
    rows = ingest.snapshot_load(_src(spark, base, "accounts"), SNAPSHOT_AS_OF)
    return store.write("accounts", rows, sort_by=["id"])


def _replay(spark: SparkSession, base: str, history: bool) -> DataFrame:
    store = TableStore(spark, run_folder(spark, "bronze"))
    src = _src(spark, base, "messages")
    first = src.agg(F.min(F.to_date("updated_at"))).first()[0]
    return ingest.replay_schedule(store, "messages", src, REPORT_AS_OF, history, first)


def ingest_incremental_latest(spark: SparkSession, base: str) -> DataFrame:
    """Replay 20-minute incremental loads of messages into latest-version bronze."""
    return _replay(spark, base, history=False)


def ingest_incremental_history(spark: SparkSession, base: str) -> DataFrame:
    """Replay 20-minute incremental loads of messages into one version per id and load day."""
    return _replay(spark, base, history=True)


def ingest_resume_from_marks(spark: SparkSession, base: str) -> DataFrame:
    """Run the scheduled ingest of all tables over three days with a stop; report final marks.

    After the stop a new runner goes on from the saved marks.
    """
    store = TableStore(spark, run_folder(spark, "bronze"))
    ingest.ScheduledIngest(spark, base, store).run_schedule(ingest.schedule(RESUME_START, RESUME_STOP[0]))
    return ingest.ScheduledIngest(spark, base, store).run_schedule(ingest.schedule(RESUME_STOP[1], REPORT_AS_OF))


def ingest_history_from_marks(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled history-mode ingest of the changing tables over three days with a stop; every stored version.

    The first run of a day still reads from the older mark, so the day also holds the latest
    version of whatever changed on the day before.
    """
    store = TableStore(spark, run_folder(spark, "bronze"))
    specs = [ingest.IngestSpec(name, "incremental", only_latest=False) for name in CHANGE_EXTRACTS]
    ingest.ScheduledIngest(spark, base, store, specs).run_schedule(ingest.schedule(RESUME_START, REPORT_AS_OF, pauses=[RESUME_STOP]))
    parts = [store.read(n).select(F.lit(n).alias("table_name"), "id", "partition_value", "updated_at") for n in CHANGE_EXTRACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def end_to_end_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bronze ingest, star schema and marts with one reporting time; report row counts per layer."""
    return pipeline.end_to_end_refresh(spark, base, REPORT_AS_OF)


# ---- streaming ------------------------------------------------------------------
def _message_changes(spark: SparkSession, base: str) -> DataFrame:
    path = table_path(base, "messages")
    return streaming.message_stream(spark, path, spark.read.parquet(path).schema)


def stream_messages_to_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Stream message changes into a bronze table of current versions."""
    return streaming.upsert_messages_to_bronze(spark, _message_changes(spark, base), run_folder(spark, "stream"))


def stream_account_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream running per-account daily incoming and outgoing counts."""
    return streaming.account_daily_counts(spark, _message_changes(spark, base), run_folder(spark, "stream"))


def stream_template_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream running per-template daily delivery status counts."""
    templates = Warehouse(spark, base).template_dimension()

    def resolve(stream: DataFrame) -> DataFrame:
        return messages_plan.resolve_template(messages_plan.with_template_fields(stream), templates)

    return streaming.template_status_counts(spark, _message_changes(spark, base), resolve, run_folder(spark, "stream"))


# ---- campaigns and serving copies -----------------------------------------------
def _campaign_transactions(spark: SparkSession, base: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse(spark, base, materialize_current=True)
    rows = campaigns.campaign_transactions(
        wh.current("messages"), wh.current("support_conversations"), _src(spark, base, "campaigns"),
        wh.template_dimension(), _src(spark, base, "error_codes"),
    )
    return wh, rows


def _by_scheduled_month(store: TableStore, name: str, rows: DataFrame, sort_by: list[str]) -> DataFrame:
    """Write a campaign table in one partition per month of scheduled_at, and return it read back."""
    stored = rows.withColumn("scheduled_month", month_id(F.to_date("scheduled_at")))
    return store.write(name, stored, partition_by=["scheduled_month"], sort_by=sort_by).select(rows.columns)


def campaign_transaction(spark: SparkSession, base: str) -> DataFrame:
    """One row per campaign message with status, error, template and nearest contact reply."""
    wh, rows = _campaign_transactions(spark, base)
    return _by_scheduled_month(wh.store, "fct_campaign_transaction", rows, ["campaign_id", "message_id"])


def campaign_agg(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign and inbox: contacts targeted by outcome, replies and error codes."""
    wh, rows = _campaign_transactions(spark, base)
    stored = _by_scheduled_month(wh.store, "fct_campaign_transaction", rows, ["campaign_id", "message_id"])
    return _by_scheduled_month(wh.store, "fct_campaign_agg", campaigns.campaign_summary(stored), ["campaign_id"])


SERVING_TABLE = "fct_active_users_daily_dwh"
SERVING_KEY = ("user_id", "account_id", "date_id")


def publish_active_users_dwh(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """Build the daily activity fact and publish it to the serving database, read back after the write.

    Without a ``url`` the serving copy goes to an embedded Derby database in the run folder.
    """
    wh = Warehouse(spark, base)
    daily = wh.build_fct_active_users_daily()
    url = url or f"jdbc:derby:{wh.store.root}/serving;create=true"
    jdbc.create_table(spark, url, SERVING_TABLE, SERVING_DDL, SERVING_KEY)
    jdbc.publish_jdbc(daily, url, SERVING_TABLE)
    served = jdbc.scan_jdbc(spark, url, SERVING_TABLE)
    # Databases may report identifiers in upper case; the warehouse names are lower case.
    served = served.toDF(*[c.lower() for c in served.columns])
    return schemas.conform(served, schemas.FCT_ACTIVE_USERS_DAILY)


SERVING_DDL = (
    "user_id BIGINT NOT NULL, account_id BIGINT NOT NULL, date_id INT NOT NULL, month_id INT NOT NULL, "
    "is_active_today INT NOT NULL, num_contacts INT NOT NULL, num_messages INT NOT NULL, "
    "num_contacts_replied INT NOT NULL, etl_inserted TIMESTAMP NOT NULL"
)
