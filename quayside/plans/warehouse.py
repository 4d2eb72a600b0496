"""Running the models against stored tables: one :class:`Warehouse` per store folder.

Builders read the bronze sources from ``base``, merge into the stored state and
write each table, returning it read back. A fresh store starts every table empty.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.dates import BUSINESS_UTC_OFFSET_HOURS, ntz
from quayside.operators import quality
from quayside.operators.versions import latest_versions
from quayside.plans import accounts, activity, dimensions, marts, messages, templates
from quayside.session import run_folder
from quayside.sources.seeds import read_csv_seed
from quayside.sources.store import TableStore
from quayside.sources.tables import CHANGE_EXTRACTS, read_source

# Reporting time used when a caller gives none: the close of the loaded quarter.
REPORT_AS_OF = datetime(2024, 3, 31, 16, 0, 0)

STAR_TABLES = (
    "dim_date",
    "dim_ws_error_code",
    "dim_ws_template_price",
    "dim_user",
    "dim_account",
    "dim_account_user",
    "dim_contact",
    "dim_channel_whatsapp",
    "dim_inbox",
    "dim_campaign",
    "dim_ws_template",
    "fct_message",
    "fct_conversation",
    "fct_account_agg",
    "fct_active_users_daily",
    "fct_active_users_cumulated",
)
# Declared not-null columns of the warehouse tables: 33 rules over eight tables.
NOT_NULL_RULES = {
    "fct_active_users_daily": (
        "user_id", "account_id", "date_id", "month_id", "is_active_today", "num_contacts", "num_messages",
        "num_contacts_replied", "etl_inserted",
    ),
    "fct_active_users_cumulated": (
        "user_id", "account_id", "is_daily_active", "is_weekly_active", "is_monthly_active", "activity_array",
        "contact_array", "message_array", "num_contacts_7d", "num_messages_7d", "num_contacts_30d",
        "num_messages_30d", "etl_inserted",
    ),
    "dim_account": ("id", "name"),
    "dim_user": ("id",),
    "dim_campaign": ("id", "title"),
    "dim_inbox": ("id", "name"),
    "fct_account_agg": ("account_id",),
    "fct_campaign_agg": ("campaign_id", "inbox_id", "account_id"),
}
MART_TABLES = (
    "cube_account",
    "cube_active_users_today",
    "cube_active_users_cumulated",
    "cube_ws_template_status",
    "dim_account",
    "dim_user",
)


class Warehouse:
    """Star schema and marts for one bronze folder, stored under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        root: str | None = None,
        as_of: datetime = REPORT_AS_OF,
        hours: int = BUSINESS_UTC_OFFSET_HOURS,
        materialize_current: bool = False,
        message_lookback: int | None = messages.MESSAGE_LOOKBACK_DAYS,
        known_only: bool = False,
    ):
        """``message_lookback`` bounds the message fact, None taking all messages.

        With ``known_only`` change extracts are read as they stood at ``as_of``, which
        matters when a run of an earlier day is repeated.
        """
        self.spark = spark
        self.message_lookback = message_lookback
        self.known_only = known_only
        self.materialize_current = materialize_current
        self._current: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self.base = base
        self.as_of = as_of
        self.hours = hours
        self.store = TableStore(spark, root or run_folder(spark, "warehouse"))
        self.marts = TableStore(spark, f"{self.store.root}/marts")
        self._templates_inferred = False

    # ---- inputs -------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        rows = read_source(self.spark, self.base, name)
        return rows.filter(F.col("updated_at") <= ntz(self.as_of)) if self.known_only and name in CHANGE_EXTRACTS else rows

    def current(self, name: str) -> DataFrame:
        """Current versions of a change extract.

        With ``materialize_current`` the reduction runs once per warehouse run and is
        written to the store, so builders that share an extract share one shuffle. No
        table holds the text of messages, so it is left out there.
        """
        if not self.materialize_current:
            return latest_versions(self.source(name))
        with self._lock:
            if name not in self._current:
                rows = self.source(name).drop("content") if name == "messages" else self.source(name)
                self._current[name] = self.store.write(f"_current_{name}", latest_versions(rows))
            return self._current[name]

    def stored(self, name: str) -> DataFrame:
        return self.store.read(name, schemas.TABLE_SCHEMAS[name])

    @property
    def day(self) -> date:
        """The UTC day of as_of, used by the account measures."""
        return self.as_of.date()

    # ---- reference data -----------------------------------------------------
    def load_error_code_seed(self, csv_path: str | None = None) -> DataFrame:
        """Replace the error-code lookup, from the source table or a CSV seed file."""
        rows = read_csv_seed(self.spark, csv_path, schemas.DIM_WS_ERROR_CODE) if csv_path else self.source("error_codes")
        return self.store.write("dim_ws_error_code", dimensions.dim_ws_error_code(rows))

    def load_template_price_seed(self, csv_path: str | None = None) -> DataFrame:
        """Replace the rate card, from the source table or a CSV seed file."""
        rows = (
            read_csv_seed(self.spark, csv_path, schemas.DIM_WS_TEMPLATE_PRICE) if csv_path else self.source("template_prices")
        )
        return self.store.write("dim_ws_template_price", dimensions.dim_ws_template_price(rows))

    def build_dim_date(self) -> DataFrame:
        nxt = dimensions.dim_date(self.stored("dim_date"), self.spark)
        return self.store.write("dim_date", nxt, sort_by=["id"], reads_itself=True)

    # ---- dimensions ---------------------------------------------------------
    def _merge_dim(self, name: str, fn, *inputs: DataFrame, keys=("id",)) -> DataFrame:
        nxt = fn(self.stored(name), *inputs)
        return self.store.write(name, nxt, sort_by=list(keys), reads_itself=True)

    def build_dim_account(self) -> DataFrame:
        return self._merge_dim("dim_account", dimensions.dim_account, self.source("accounts"))

    def build_dim_user(self) -> DataFrame:
        return self._merge_dim("dim_user", dimensions.dim_user, self.source("users"))

    def build_dim_account_user(self) -> DataFrame:
        return self._merge_dim(
            "dim_account_user", dimensions.dim_account_user, self.source("account_users"), keys=("account_id", "user_id")
        )

    def build_dim_contact(self) -> DataFrame:
        return self._merge_dim("dim_contact", dimensions.dim_contact, self.source("contacts"))

    def build_dim_channel_whatsapp(self) -> DataFrame:
        return self._merge_dim("dim_channel_whatsapp", dimensions.dim_channel_whatsapp, self.source("channel_whatsapp"))

    def build_dim_inbox(self) -> DataFrame:
        return self._merge_dim("dim_inbox", dimensions.dim_inbox, self.source("inboxes"))

    def build_dim_campaign(self) -> DataFrame:
        return self._merge_dim("dim_campaign", dimensions.dim_campaign, self.source("campaigns"))

    def build_dim_ws_template(self) -> DataFrame:
        nxt = templates.dim_ws_template(self.stored("dim_ws_template"), self.source("channel_whatsapp"), self.source("inboxes"))
        return self.store.write("dim_ws_template", nxt, sort_by=["id"], reads_itself=True)

    def infer_missing_templates(self) -> DataFrame:
        dim = self.stored("dim_ws_template") if self.store.exists("dim_ws_template") else self.build_dim_ws_template()
        nxt = templates.infer_missing_templates(dim, self.current("messages"), self.source("inboxes"))
        out = self.store.write("dim_ws_template", nxt, sort_by=["id"], reads_itself=True)
        self._templates_inferred = True
        return out

    def build_templates(self) -> DataFrame:
        """Listed templates merged into the dimension and inferred ones added, in one write."""
        listed = templates.dim_ws_template(
            self.stored("dim_ws_template"), self.source("channel_whatsapp"), self.source("inboxes")
        )
        nxt = templates.infer_missing_templates(listed, self.current("messages"), self.source("inboxes"))
        out = self.store.write("dim_ws_template", nxt, sort_by=["id"], reads_itself=True)
        self._templates_inferred = True
        return out

    def template_dimension(self) -> DataFrame:
        """The template dimension after inference, built once per run."""
        with self._lock:
            if not self._templates_inferred:
                self.build_templates()
            return self.store.read("dim_ws_template")

    # ---- facts --------------------------------------------------------------
    def message_rows(self, lookback_days: int | None) -> DataFrame:
        """Fact rows of current messages, all or those updated within the lookback before as_of.

        The newest version of a message is within the lookback exactly when any of its
        versions is, so the bound is applied before versions are reduced and reaches the scan.
        Where the current versions are stored already, they are read and not reduced again.
        """
        tpl = self.template_dimension()
        if lookback_days is None:
            rows = self.current("messages")
        elif self.materialize_current:
            rows = messages.updated_within(self.current("messages"), self.as_of, lookback_days)
        else:
            rows = latest_versions(messages.updated_within(self.source("messages"), self.as_of, lookback_days))
        return messages.message_rows(
            rows,
            self.current("support_conversations"),
            self.source("attachments"),
            tpl,
            self.source("error_codes"),
        )

    def build_fct_message(self) -> DataFrame:
        """Merge the lookback batch into the fact, rewriting only the months the batch touches.

        The batch is written once; the touched months (a handful of values) are read
        from it, and only those month partitions of the stored fact are read and replaced.
        """
        batch = messages.message_month(self.message_rows(self.message_lookback))
        if not self.store.exists("fct_message"):
            out = self.store.replace_partitions("fct_message", batch, ["created_month"], sort_by=["id"])
            return schemas.conform(out, schemas.FCT_MESSAGE)
        staged = self.store.write("_fct_message_batch", batch)
        months = sorted(r[0] for r in staged.select("created_month").distinct().collect())
        stored = self.store.read("fct_message").filter(F.col("created_month").isin(months))
        merged = messages.message_month(messages.merge_messages(stored.drop("created_month"), staged.drop("created_month")))
        out = self.store.replace_partitions("fct_message", merged, ["created_month"], sort_by=["id"])
        return schemas.conform(out, schemas.FCT_MESSAGE)

    def build_fct_conversation(self) -> DataFrame:
        return self._merge_dim("fct_conversation", messages.fct_conversation, self.current("support_conversations"))

    def account_measures(self, day: date) -> DataFrame:
        return accounts.fct_account_agg(
            self.source("account_users"),
            self.current("contacts"),
            self.source("inboxes"),
            self.current("messages"),
            self.current("support_conversations"),
            day,
        )

    def build_fct_account_agg(self, day: date | None = None) -> DataFrame:
        """Replace the partition of ``day`` (default: the UTC day of as_of); other days stay."""
        d = day or self.day
        out = self.store.replace_partition_value("fct_account_agg", self.account_measures(d), "partition_date", d.isoformat())
        return schemas.conform(out, schemas.FCT_ACCOUNT_AGG)

    def daily_activity(self) -> DataFrame:
        return activity.fct_active_users_daily(
            self.source("account_users"),
            self.current("messages"),
            self.current("support_conversations"),
            self.as_of,
            self.hours,
        )

    def build_fct_active_users_daily(self) -> DataFrame:
        return self.store.write("fct_active_users_daily", self.daily_activity(), sort_by=["user_id", "account_id", "date_id"])

    def build_fct_active_users_cumulated(self) -> DataFrame:
        """Append today's load; a rerun for the same as_of replaces that load's partition."""
        if not self.store.exists("fct_active_users_daily"):
            self.build_fct_active_users_daily()
        load = activity.fct_active_users_cumulated(self.store.read("fct_active_users_daily"), self.as_of, self.hours)
        return self._write_loads(load)

    def _write_loads(self, loads: DataFrame) -> DataFrame:
        """Cumulated loads are stored one partition per load time; only a load of the same time is replaced."""
        out = self.store.replace_partitions(
            "fct_active_users_cumulated", loads.withColumn("load_time", F.date_format("etl_inserted", "yyyyMMdd'T'HHmmss")), ["load_time"]
        )
        return schemas.conform(out, schemas.FCT_ACTIVE_USERS_CUMULATED)

    def backfill_active_users_cumulated(self, days: list[date]) -> DataFrame:
        """Recompute the cumulated load of each local day in ``days`` (as_of = that day at the same time)."""
        if not self.store.exists("fct_active_users_daily"):
            self.build_fct_active_users_daily()
        as_ofs = [datetime.combine(d, self.as_of.time()) for d in days]
        loads = activity.cumulated_for_days(self.store.read("fct_active_users_daily"), as_ofs, self.hours)
        self._write_loads(loads)
        stamps = [a for a in as_ofs]
        out = schemas.conform(self.store.read("fct_active_users_cumulated"), schemas.FCT_ACTIVE_USERS_CUMULATED)
        return out.filter(F.col("etl_inserted").isin(*[ntz(a) for a in stamps]))

    def backfill_account_agg(self, first: date, last: date) -> DataFrame:
        """Rebuild every day's account measures from ``first`` to ``last``, one partition per day."""
        rows = accounts.fct_account_agg_days(
            self.source("account_users"),
            self.current("contacts"),
            self.source("inboxes"),
            self.current("messages"),
            self.current("support_conversations"),
            first,
            last,
        )
        self.store.replace_partitions("fct_account_agg", rows, ["partition_date"])
        out = schemas.conform(self.store.read("fct_account_agg"), schemas.FCT_ACCOUNT_AGG)
        return out.filter(F.col("partition_date").between(first, last))

    def declare_empty_tables(self) -> None:
        """Declared tables that no builder loads exist as empty tables of their schema."""
        for name in ("fct_campaign_agg", "fct_campaign_transaction"):
            if not self.store.exists(name):
                self.store.write(name, self.spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]))

    def check_not_null_rules(self) -> DataFrame:
        tables = {name: self.store.read(name) for name in NOT_NULL_RULES}
        return quality.not_null_violations(self.spark, tables, NOT_NULL_RULES)

    # ---- marts --------------------------------------------------------------
    def cube_account(self) -> DataFrame:
        agg = self.store.read("fct_account_agg") if self.store.exists("fct_account_agg") else self.build_fct_account_agg()
        dim = self.stored("dim_account") if self.store.exists("dim_account") else self.build_dim_account()
        return self.marts.write("cube_account", marts.cube_account(agg, dim, self.day))

    def cube_active_users_today(self) -> DataFrame:
        daily = (
            self.store.read("fct_active_users_daily")
            if self.store.exists("fct_active_users_daily")
            else self.build_fct_active_users_daily()
        )
        return self.marts.write("cube_active_users_today", marts.cube_active_users_today(daily))

    def cube_active_users_cumulated(self) -> DataFrame:
        cum = (
            schemas.conform(self.store.read("fct_active_users_cumulated"), schemas.FCT_ACTIVE_USERS_CUMULATED)
            if self.store.exists("fct_active_users_cumulated")
            else self.build_fct_active_users_cumulated()
        )
        return self.marts.write("cube_active_users_cumulated", marts.cube_active_users_cumulated(cum))

    def contact_markets(self) -> DataFrame:
        """Contacts matched to rate-card markets, from the star schema when it holds them."""
        if self.store.exists("dim_contact") and self.store.exists("dim_ws_template_price"):
            return marts.contact_markets(self.store.read("dim_contact"), self.store.read("dim_ws_template_price"))
        return marts.contact_markets(self.current("contacts"), self.source("template_prices"))

    def cube_ws_template_status(self, fct_rows: DataFrame | None = None) -> DataFrame:
        rows = fct_rows if fct_rows is not None else self.message_rows(None)
        tpl = self.store.read("dim_ws_template")
        out = marts.cube_ws_template_status(rows, tpl, self.contact_markets(), self.as_of, self.hours)
        return self.marts.write("cube_ws_template_status", out)

    def stg_dim_account(self) -> DataFrame:
        dim = self.stored("dim_account") if self.store.exists("dim_account") else self.build_dim_account()
        return self.marts.write("dim_account", marts.stg_dim_account(dim))

    def stg_dim_user(self) -> DataFrame:
        dim = self.stored("dim_user") if self.store.exists("dim_user") else self.build_dim_user()
        return self.marts.write("dim_user", marts.stg_dim_user(dim))

    # ---- whole refreshes ----------------------------------------------------
    def once_time_setup(self) -> DataFrame:
        counts = {
            "dim_ws_error_code": self.load_error_code_seed().count(),
            "dim_ws_template_price": self.load_template_price_seed().count(),
            "dim_date": self.build_dim_date().count(),
        }
        return self._counts(counts)

    def star_schema_refresh(self, parallel_jobs: int = 4) -> DataFrame:
        """Seeds and calendar, eight dimensions, template inference, then the facts.

        Builders that do not depend on each other run as concurrent Spark jobs, so
        small tables do not leave the cluster idle; each table is counted right after
        it is written.
        """
        self.materialize_current = True

        def run(builders: dict) -> dict[str, int]:
            with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
                futures = {name: pool.submit(lambda f=f: f().count()) for name, f in builders.items()}
                return {name: fut.result() for name, fut in futures.items()}

        counts = run(
            {
                "dim_ws_error_code": self.load_error_code_seed,
                "dim_ws_template_price": self.load_template_price_seed,
                "dim_date": self.build_dim_date,
                "dim_user": self.build_dim_user,
                "dim_account": self.build_dim_account,
                "dim_account_user": self.build_dim_account_user,
                "dim_contact": self.build_dim_contact,
                "dim_channel_whatsapp": self.build_dim_channel_whatsapp,
                "dim_inbox": self.build_dim_inbox,
                "dim_campaign": self.build_dim_campaign,
                "dim_ws_template": self.template_dimension,
            }
        )
        counts.update(
            run(
                {
                    "fct_message": self.build_fct_message,
                    "fct_conversation": self.build_fct_conversation,
                    "fct_account_agg": self.build_fct_account_agg,
                    "fct_active_users_daily": self.build_fct_active_users_daily,
                }
            )
        )
        counts["fct_active_users_cumulated"] = self.build_fct_active_users_cumulated().count()
        self.declare_empty_tables()
        return self._counts({name: counts[name] for name in STAR_TABLES})

    def mart_refresh(self) -> DataFrame:
        """Rebuild the six marts from the stored star schema only."""
        fct = schemas.conform(self.store.read("fct_message"), schemas.FCT_MESSAGE)
        counts = {
            "cube_account": self.cube_account().count(),
            "cube_active_users_today": self.cube_active_users_today().count(),
            "cube_active_users_cumulated": self.cube_active_users_cumulated().count(),
            "cube_ws_template_status": self.cube_ws_template_status(fct).count(),
            "dim_account": self.stg_dim_account().count(),
            "dim_user": self.stg_dim_user().count(),
        }
        return self._counts(counts)

    def _counts(self, counts: dict[str, int]) -> DataFrame:
        """One row per written table with the row count taken right after its write."""
        return self.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def daily_runs(spark: SparkSession, base: str, root: str, as_ofs: list[datetime]) -> Warehouse:
    """Refresh the star schema under ``root`` once for each time, every run merging into what the last one left.

    Repeating the last run changes nothing. Returns the warehouse of the last run.
    """
    for as_of in as_ofs:
        warehouse = Warehouse(spark, base, root=root, as_of=as_of, known_only=True)
        warehouse.star_schema_refresh()
    return warehouse


def stored_changes(warehouse: Warehouse) -> DataFrame:
    """Id, status and times of all rows in the three tables that merge change extracts."""
    parts = []
    for name in ("dim_contact", "fct_conversation", "fct_message"):
        rows = schemas.conform(warehouse.store.read(name), schemas.TABLE_SCHEMAS[name])
        status = F.col("status") if "status" in rows.columns else F.lit(None).cast("int").alias("status")
        parts.append(rows.select(F.lit(name).alias("table_name"), "id", status, "created_at", "updated_at"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Reference SQL (DuckDB dialect) of three daily runs: what each run saw, and what merging leaves.
def _known(table: str, run: int) -> str:
    return (f"SELECT {run} AS run, * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, "
            f"etl_inserted DESC) AS _rn FROM {table} WHERE updated_at <= TIMESTAMP '2024-03-{28 + run} 16:00:00') WHERE _rn = 1")


def _all_runs(table: str) -> str:
    return " UNION ALL ".join(_known(table, run) for run in (1, 2, 3))


DAILY_RUNS_SQL = f"""WITH k AS ({_known("contacts", 3)}), c AS ({_all_runs("support_conversations")}), m AS ({_all_runs("messages")}),
s AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY run) AS before, row_number() OVER (PARTITION BY id ORDER BY run) AS n,
        first_value(created_at) OVER (PARTITION BY id ORDER BY run) AS first_created FROM c),
t AS (SELECT m.*, first_value(m.created_at) OVER (PARTITION BY m.id ORDER BY m.run) AS first_created FROM m JOIN c
      ON m.conversation_id = c.id AND m.run = c.run WHERE m.updated_at >= TIMESTAMP '2024-03-29 16:00:00' + to_days(m.run - 31))
SELECT 'dim_contact' AS table_name, id, CAST(NULL AS INTEGER) AS status, created_at, updated_at FROM k
UNION ALL SELECT 'fct_conversation', id, arg_max({{'s': status}}, run).s, max(first_created), arg_max(updated_at, run)
FROM s WHERE n = 1 OR status IS DISTINCT FROM before GROUP BY id
UNION ALL SELECT 'fct_message', id, arg_max({{'s': status}}, run).s, max(first_created), arg_max(updated_at, run) FROM t GROUP BY id"""

# Reference SQL (DuckDB dialect) of the one-time setup's table counts, for tests.
ONCE_TIME_SETUP_SQL = """SELECT 'dim_ws_error_code' AS table_name, count(*) AS row_count FROM error_codes
UNION ALL SELECT 'dim_ws_template_price', count(*) FROM template_prices
UNION ALL SELECT 'dim_date', 7670"""


def _not_null_rules_sql() -> str:
    from quayside.plans.accounts import FCT_ACCOUNT_AGG_SQL
    from quayside.plans.activity import FCT_ACTIVE_USERS_CUMULATED_SQL, FCT_ACTIVE_USERS_DAILY_SQL
    from quayside.plans.dimensions import DIM_ACCOUNT_SQL, DIM_CAMPAIGN_SQL, DIM_INBOX_SQL, DIM_USER_SQL

    sources = {
        "fct_active_users_daily": FCT_ACTIVE_USERS_DAILY_SQL,
        "fct_active_users_cumulated": FCT_ACTIVE_USERS_CUMULATED_SQL,
        "dim_account": DIM_ACCOUNT_SQL,
        "dim_user": DIM_USER_SQL,
        "dim_campaign": DIM_CAMPAIGN_SQL,
        "dim_inbox": DIM_INBOX_SQL,
        "fct_account_agg": FCT_ACCOUNT_AGG_SQL,
    }
    parts = []
    for table, cols in NOT_NULL_RULES.items():
        for col in cols:
            if table in sources:
                parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                             f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM ({sources[table]})")
            else:
                parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(0 AS BIGINT) AS failures")
    return " UNION ALL ".join(parts)


# Reference SQL (DuckDB dialect) of the not-null rule counts after a refresh; the campaign
# summary is declared but not loaded by the refresh, so its rules count no rows.
NOT_NULL_RULES_SQL = _not_null_rules_sql()


def _refresh_counts_sql() -> tuple[str, str]:
    from quayside.plans import accounts, activity, dimensions, messages, templates
    from quayside.plans.marts import cube_ws_template_status_sql

    star = {
        "dim_date": "SELECT 7670 AS n",
        "dim_ws_error_code": dimensions.DIM_WS_ERROR_CODE_SQL,
        "dim_ws_template_price": dimensions.DIM_WS_TEMPLATE_PRICE_SQL,
        "dim_user": dimensions.DIM_USER_SQL,
        "dim_account": dimensions.DIM_ACCOUNT_SQL,
        "dim_account_user": dimensions.DIM_ACCOUNT_USER_SQL,
        "dim_contact": dimensions.DIM_CONTACT_SQL,
        "dim_channel_whatsapp": dimensions.DIM_CHANNEL_WHATSAPP_SQL,
        "dim_inbox": dimensions.DIM_INBOX_SQL,
        "dim_campaign": dimensions.DIM_CAMPAIGN_SQL,
        "dim_ws_template": templates.INFERRED_TEMPLATES_SQL,
        "fct_message": messages.FCT_MESSAGE_SQL,
        "fct_conversation": messages.FCT_CONVERSATION_SQL,
        "fct_account_agg": accounts.FCT_ACCOUNT_AGG_SQL,
        "fct_active_users_daily": activity.FCT_ACTIVE_USERS_DAILY_SQL,
        "fct_active_users_cumulated": activity.FCT_ACTIVE_USERS_CUMULATED_SQL,
    }
    marts = {
        "cube_account": accounts.CUBE_ACCOUNT_SQL,
        "cube_active_users_today": activity.CUBE_ACTIVE_USERS_TODAY_SQL,
        "cube_active_users_cumulated": activity.CUBE_ACTIVE_USERS_CUMULATED_SQL,
        "cube_ws_template_status": cube_ws_template_status_sql(messages.ALL_MESSAGE_ROWS_SQL),
        "dim_account": dimensions.DIM_ACCOUNT_SQL,
        "dim_user": dimensions.DIM_USER_SQL,
    }

    def counts(tables: dict[str, str]) -> str:
        parts = []
        for name, sql in tables.items():
            if name == "dim_date":
                parts.append(f"SELECT '{name}' AS table_name, CAST(7670 AS BIGINT) AS row_count")
            else:
                parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})")
        return " UNION ALL ".join(parts)

    return counts(star), counts(marts)


# Reference SQL (DuckDB dialect) of the refreshes' table counts, for tests. The marts read a
# star schema whose message fact holds all messages.
STAR_SCHEMA_COUNTS_SQL, MART_COUNTS_SQL = _refresh_counts_sql()
