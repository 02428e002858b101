"""Log-report jobs: read the shipped ``log_lines`` table and run one report.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, and returns a DataFrame.  ``as_of`` is the report date used to give
traditional syslog timestamps (which carry no year) their year; it defaults
to the end of the shipped log period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailspark.operators import analytics, bans, lifecycle, outages, problems, search, sessions, trace, traffic
from mailspark.operators.dates import date_range_filter as filter_days
from mailspark.sources import maillog
from mailspark.session import derived_table, fresh_path
from mailspark.sources.tables import read_table

AS_OF = "2024-01-31"


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw lines, with only the columns ingest needs."""
    return read_table(spark, base, "log_lines").select("seq", "value")


def events(spark: SparkSession, base: str, as_of=AS_OF, syslog_name: str = "postfix") -> DataFrame:
    """The full typed event table of the shipped log, written once per session.

    The table is written to the shared checkpoint folder and read back, as
    a production ingest writes it once for all reports: later reports of the
    same session and unchanged input read that copy instead of parsing again.
    Reading it back also gives reports Parquet pruning and pushdown.
    """
    source = f"{base.rstrip('/')}/log_lines.parquet"
    return derived_table(
        spark, "events", [source], (str(as_of), syslog_name),
        lambda: maillog.mail_events(log_lines(spark, base), as_of, syslog_name),
    )


def lifecycle_events(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Events with their message's epoch, origin, sender, size and last relay, written once."""
    source = f"{base.rstrip('/')}/log_lines.parquet"
    return derived_table(
        spark, "lifecycle", [source], (str(as_of),),
        # The message text columns are not read downstream; leaving them out
        # keeps them out of the shuffle on (host, qid) and the written copy.
        lambda: lifecycle.with_lifecycle(
            events(spark, base, as_of).drop("payload", "reason", "status_text", "giveup_stage")
        ),
    )


def mail_log_ingest(spark: SparkSession, base: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """One typed row per dated mail-system line, from the day-partitioned table at ``folder`` (a new one by default).

    Only lines behind the last ``seq`` that the table holds are parsed and added.
    """
    folder = folder or fresh_path(spark, "mail-log")
    maillog.ingest_lines(log_lines(spark, base), folder, as_of)
    return maillog.read_ingested(spark, folder)


def unprocessed_lines(spark: SparkSession, base: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """Mail-system lines that no parsing rule understood, from the stage-partitioned table that the ingest writes beside its events."""
    folder = folder or fresh_path(spark, "mail-log")
    maillog.ingest_lines(log_lines(spark, base), folder, as_of)
    return maillog.read_unparsed(spark, folder)


def _relay_events(spark: SparkSession, base: str, as_of) -> DataFrame:
    """The typed event table of the relay servers' log, written once per session."""
    lines = read_table(spark, base, "relay_log").select("seq", "value")
    return derived_table(spark, "relay_events", [f"{base.rstrip('/')}/relay_log.parquet"], (str(as_of),), lambda: maillog.mail_events(lines, as_of))


def delivery_trace(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return trace.delivery_trace(_relay_events(spark, base, as_of))


def alias_usage(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Aliases in the logs of the mail servers and of the relay servers together."""
    columns = ["kind", "orig_to", "recipient", "ts"]
    return search.alias_usage(events(spark, base, as_of).select(columns).union(_relay_events(spark, base, as_of).select(columns)))


def login_ban_list(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return bans.login_ban_list(_relay_events(spark, base, as_of))


def message_lifecycle(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return lifecycle.message_lifecycle(events(spark, base, as_of))


def grand_totals(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    dated = maillog.dated_lines(log_lines(spark, base), as_of, dedupe=False)
    return traffic.grand_totals(events(spark, base, as_of), dated, lifecycle_events(spark, base, as_of))


def traffic_per_day(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return traffic.traffic_per_day(events(spark, base, as_of))


def traffic_per_hour(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return traffic.traffic_per_hour(events(spark, base, as_of))


def recipient_domain_summary(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return traffic.recipient_domain_summary(lifecycle_events(spark, base, as_of))


def sender_domain_summary(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return traffic.sender_domain_summary(lifecycle_events(spark, base, as_of))


def top_senders(spark: SparkSession, base: str, as_of=AS_OF, top: int = 20) -> DataFrame:
    return traffic.top_senders(lifecycle_events(spark, base, as_of), top)


def top_recipients(spark: SparkSession, base: str, as_of=AS_OF, top: int = 20, use_orig_to: bool = False) -> DataFrame:
    """The busiest recipients; with ``use_orig_to`` aliases count instead of the addresses behind them."""
    rows = lifecycle_events(spark, base, as_of)
    return traffic.top_recipients(search.by_original_recipient(rows) if use_orig_to else rows, top)


def messages_without_size(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return traffic.messages_without_size(lifecycle_events(spark, base, as_of))


def expired_detail(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return traffic.expired_detail(lifecycle_events(spark, base, as_of))



def deferral_detail(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.deferral_detail(events(spark, base, as_of))


def bounce_detail(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.bounce_detail(events(spark, base, as_of))


def smtpd_reject_detail(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.smtpd_reject_detail(events(spark, base, as_of))


def content_reject_detail(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.content_reject_detail(events(spark, base, as_of))


def rejected_senders(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.rejected_senders(events(spark, base, as_of))


def delivery_outages(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return outages.delivery_outages(events(spark, base, as_of))


def warning_summary(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.warning_summary(events(spark, base, as_of))


def daemon_messages(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.daemon_messages(events(spark, base, as_of))


def smtp_exceptions(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.smtp_exceptions(events(spark, base, as_of))


def tls_levels(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.tls_levels(events(spark, base, as_of))


def inbound_tls_errors(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return problems.inbound_tls_errors(events(spark, base, as_of))


def nested_top_k(spark: SparkSession, base: str, as_of=AS_OF, top: int = 5) -> DataFrame:
    """The daemon-message counts, top leaves per (kind, service) group."""
    counts = problems.daemon_messages(events(spark, base, as_of))
    return problems.nested_top_k(counts, ["kind", "service"], "text", top)


def queue_id_audit(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return search.queue_id_audit(events(spark, base, as_of))


def message_detail(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return search.message_detail(events(spark, base, as_of))


def smtpd_sessions(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return sessions.smtpd_sessions(events(spark, base, as_of))


def postscreen_sessions(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return sessions.postscreen_sessions(events(spark, base, as_of))


def smtpd_connection_stats(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return sessions.smtpd_connection_stats(events(spark, base, as_of))


def postscreen_stats(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return sessions.postscreen_stats(events(spark, base, as_of))


def postscreen_actions(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return sessions.postscreen_actions(events(spark, base, as_of))


def senders_by_recipient(spark: SparkSession, base: str, pattern: str = "northgate-freight.test",
                         as_of=AS_OF) -> DataFrame:
    return search.senders_by_recipient(events(spark, base, as_of), pattern)


def recipients_by_sender(spark: SparkSession, base: str, pattern: str = "bounce", as_of=AS_OF) -> DataFrame:
    return search.recipients_by_sender(events(spark, base, as_of), pattern)


def normalize_addresses(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return search.normalize_addresses(events(spark, base, as_of), ignore_case=True, verp=1)


def resolve_hosts(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return search.resolve_hosts(events(spark, base, as_of))


def date_range_filter(spark: SparkSession, base: str, range_text: str = "last week",
                      report_day: str = "2024-01-17", as_of=AS_OF) -> DataFrame:
    """Events of a named period relative to ``report_day``."""
    return filter_days(mail_log_ingest(spark, base, as_of), range_text, report_day).select("seq", "day")


def approx_distinct_parties_per_day(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return analytics.approx_distinct_parties_per_day(events(spark, base, as_of))


def delay_percentiles_by_domain(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return analytics.delay_percentiles_by_domain(events(spark, base, as_of))


def hot_domain_daily_traffic(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    return analytics.hot_domain_daily_traffic(lifecycle_events(spark, base, as_of))


def mail_log_summary_report(spark: SparkSession, base: str, as_of=AS_OF, top: int | None = None) -> DataFrame:
    """All log reports from one parse (the event table is materialized once)."""
    ev = events(spark, base, as_of)
    lc = lifecycle_events(spark, base, as_of)
    dated = maillog.dated_lines(log_lines(spark, base), as_of, dedupe=False)
    g = traffic.grand_totals(ev, dated, lc)
    totals = [c for c, t in g.dtypes if t in ("bigint", "int")]
    counts = ["count"]
    return analytics.summary_report([
        ("Grand totals", g, [], totals),
        ("Per-day traffic summary", traffic.traffic_per_day(ev), ["day"],
         ["received", "delivered", "deferred", "bounced", "rejected"]),
        ("Per-hour traffic daily average", traffic.traffic_per_hour(ev), ["hour"],
         ["received", "delivered", "deferred", "bounced", "rejected"]),
        ("Host/domain summary: message delivery", traffic.recipient_domain_summary(lc, top), ["domain"],
         ["delivered", "bytes", "deferred", "avg_delay", "max_delay"]),
        ("Host/domain summary: messages received", traffic.sender_domain_summary(lc, top), ["domain"],
         ["messages", "bytes"]),
        ("Senders by message count and size", traffic.top_senders(lc, top), ["by", "rank", "sender"], ["value"]),
        ("Recipients by message count and size", traffic.top_recipients(lc, top), ["by", "rank", "recipient"],
         ["value"]),
        ("Message deferral detail", problems.deferral_detail(ev), ["service", "host", "reason"], counts),
        ("Message bounce detail (by relay)", problems.bounce_detail(ev), ["relay", "reason"], counts),
        ("Message reject detail", problems.smtpd_reject_detail(ev), ["action", "stage", "reason", "offender"],
         counts),
        ("Content reject detail", problems.content_reject_detail(ev), ["action", "part", "text"], counts),
        ("Warnings", problems.warning_summary(ev), ["service", "text"], counts),
        ("Fatal errors, panics and master daemon messages", problems.daemon_messages(ev),
         ["kind", "service", "text"], counts),
        ("smtp delivery failures", problems.smtp_exceptions(ev), ["message", "host"], counts),
        ("Expired messages by last relay", traffic.expired_detail(lc), ["relay"], ["messages"]),
        ("smtpd connections", sessions.smtpd_connection_stats(ev), ["level", "group"],
         ["connections", "total_seconds", "avg_seconds", "max_seconds"]),
        ("postscreen sessions", sessions.postscreen_stats(ev), ["level", "group"],
         ["connections", "total_seconds", "avg_seconds", "max_seconds"]),
        ("TLS levels of deliveries", problems.tls_levels(ev), ["level", "relay"], counts),
        ("Inbound TLS errors", problems.inbound_tls_errors(ev), ["message", "client"], counts),
        ("postscreen actions", sessions.postscreen_actions(ev), ["action", "ip"], counts),
        ("Message detail", search.message_detail(ev), ["sender", "host", "qid", "epoch"], ["recipients"]),
        ("Messages with no size data", traffic.messages_without_size(lc), ["host", "qid", "epoch"], ["recipient"]),
    ])
