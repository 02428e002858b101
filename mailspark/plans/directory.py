"""Directory, job-run and server-file jobs over the shipped tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.operators import accounts, dumps, migration
from mailspark.operators import directory as dr
from mailspark.operators.landing import write_snapshot
from mailspark.session import fresh_path
from mailspark.operators.folders import message_delivered
from mailspark.sources.maillog import dated_lines
from mailspark.sources.mailstore import FOLDER_SENT, load_store
from mailspark.sources.tables import read_table

AS_OF = "2024-01-31"
STORE_PREFIX = "/var/lib/mailstore/user/"


def select_mailboxes(spark: SparkSession, base: str, domain: str = "northgate-freight.test") -> DataFrame:
    return dr.select_mailboxes(
        read_table(spark, base, "users"), read_table(spark, base, "domains"), domain=domain,
        active_domains=True, status=0, imap=True, ignore_prefixes=["archive", "ann."],
    )


def domain_mailbox_map(spark: SparkSession, base: str) -> DataFrame:
    return dr.domain_mailbox_map(read_table(spark, base, "users"), read_table(spark, base, "domains"), [STORE_PREFIX])


def account_census(spark: SparkSession, base: str) -> DataFrame:
    return dr.account_census(read_table(spark, base, "users"))


def job_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return dr.job_outcome_summary(read_table(spark, base, "runs"))


def job_failure_codes(spark: SparkSession, base: str) -> DataFrame:
    return dr.job_failure_codes(read_table(spark, base, "runs"))


def queue_backlog(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Hosts are those of the file listing plus every host seen in the log."""
    files = read_table(spark, base, "files")
    # Hosts are taken as a set, so copies of a line need no de-duplication.
    lines = read_table(spark, base, "log_lines").select("seq", "value")
    log_hosts = dated_lines(lines, as_of, dedupe=False).select("host")
    hosts = files.select("host").unionByName(log_hosts)
    return dr.queue_backlog(files, hosts)


def import_worklist(spark: SparkSession, base: str) -> DataFrame:
    return dr.import_worklist(read_table(spark, base, "users"), read_table(spark, base, "files"))


def directory_load(spark: SparkSession, base: str) -> DataFrame:
    """The account dimension, written and read back."""
    path = fresh_path(spark, "account-dimension")
    write_account_dimension(spark, base, path)
    return spark.read.parquet(path)


def account_import(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The account dimension from exported files, written to ``folder`` with the bad records in quarantine beside it."""
    folder = folder or fresh_path(spark, "accounts")
    lines = read_table(spark, base, "dump_lines").where("kind IN ('accounts_csv', 'accounts_json')")
    good, bad = accounts.account_import(accounts.read_accounts(lines), read_table(spark, base, "domains"))
    path = write_snapshot({"accounts": good, "quarantine": bad}, folder, "import")
    return spark.read.parquet(f"{path}/accounts")


def directory_sync_plan(spark: SparkSession, base: str) -> DataFrame:
    lines = read_table(spark, base, "dump_lines").where("kind = 'ldif'")
    return accounts.directory_sync_plan(accounts.directory_entries(lines), read_table(spark, base, "users"))


def store_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that own a store, as (mailbox, maildir)."""
    return dr.has_store(read_table(spark, base, "users")).select(F.col("username").alias("mailbox"), "maildir")


def write_account_dimension(spark: SparkSession, base: str, path: str) -> None:
    """The account dimension written as a table."""
    dr.directory_load(read_table(spark, base, "users"), read_table(spark, base, "domains")).write.mode("overwrite").parquet(path)


def _dump(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return read_table(spark, base, "dump_lines").where(F.col("kind") == kind).select("seq", "file", "value")


def _file_name(suffix: str) -> Column:
    """The name of a line's file without its folder and ``suffix``."""
    return F.regexp_replace(F.substring_index("file", "/", -1), f"{re.escape(suffix)}$", "")


def store_properties(spark: SparkSession, base: str) -> DataFrame:
    return dumps.store_properties(_dump(spark, base, "store"))


def device_inventory(spark: SparkSession, base: str) -> DataFrame:
    return dumps.device_inventory(_dump(spark, base, "device"))


def identity_map(spark: SparkSession, base: str) -> DataFrame:
    """Users of the old mail system, from its overview and the detail file of each login."""
    server = _dump(spark, base, "legacy_server").where("value LIKE 'server_guid%'").select(F.split("value", r"\s+")[1]).head()
    details = _dump(spark, base, "legacy_details").select(_file_name(".txt").alias("login"), "value")
    return dumps.identity_map(_dump(spark, base, "legacy_users"), details, server[0] if server else "")


def license_check(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return dr.license_check(*(read_table(spark, base, t) for t in ("licenses", "domains", "users")), as_of)


def idle_accounts(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    store = load_store(spark, base)
    sent = store.messages.where(F.col("parent_fid") == FOLDER_SENT).join(message_delivered(store), ["mailbox", "message_id"])
    return dr.idle_accounts(read_table(spark, base, "users"), device_inventory(spark, base), sent, as_of)


def account_login_match(spark: SparkSession, base: str) -> DataFrame:
    return dumps.account_login_match(read_table(spark, base, "users"), identity_map(spark, base))


def ldap_mailbox_types(spark: SparkSession, base: str) -> DataFrame:
    lines = _dump(spark, base, "ldif").select("seq", _file_name(".ldif").alias("account"), "value")
    return dumps.ldap_mailbox_types(read_table(spark, base, "users"), lines)


def migration_manifest(spark: SparkSession, base: str) -> DataFrame:
    return dumps.migration_manifest(_dump(spark, base, "migration"))


def migration_plan(spark: SparkSession, base: str) -> DataFrame:
    return migration.migration_plan(_dump(spark, base, "migration"), _dump(spark, base, "legacy_details"), read_table(spark, base, "users"))


def update_settings(spark: SparkSession, base: str, key: str = "settings.zarafa.v1.main.language", value_json: str = '"en_GB.UTF-8"') -> DataFrame:
    settings = read_table(spark, base, "settings").select("mailbox", F.col("json").alias("settings"))
    return dumps.update_settings(settings, key, value_json)
