"""Mail-server log ingest: raw syslog lines to a typed event table.

One scan plus one shuffle: re-shipped copies of a line are dropped on
``seq`` first, then every stage is a narrow projection:

1. ``dated_lines``: strip an ``[ID n facility]`` tag, accept an optional
   ``<pri>`` and version, then an RFC 3339 or ``Mon d HH:MM:SS`` timestamp
   and a host.  Traditional timestamps take the report date's year, less one
   when their month is later than the report month.
2. ``mail_events``: keep the mail-system program lines (``postfix``, or a
   custom syslog name, optionally ``/smtps`` or ``/submission``, then
   ``/service[pid]``; or bare ``postfix`` / ``postfix-script``), split off the
   queue id and classify each payload into one ``kind`` by an ordered rule
   ladder, extracting the fields that kind carries.
3. ``unparsed_lines``: the mail-system lines no rule understood.

Line order is carried by ``seq``; timestamps are whole seconds and cannot
order one message's lines.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailspark.functions.hosts import resolve_host
from mailspark.functions.patterns import match_groups, with_lateral
from mailspark.operators.landing import publish, write_parts
from mailspark.session import materialize as write_and_read

# Month abbreviations of traditional syslog timestamps, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Queue id: NOQUEUE, upper-case hex, or ten and more letters and digits without vowels.
QUEUE_ID = "^(NOQUEUE|[0-9A-F]+|[0-9a-zA-Z&&[^aeiouAEIOU]]{10,})$"

# Closing actions of postscreen sessions.
POSTSCREEN_CLOSERS = ["DISCONNECT", "HANGUP", "PASS NEW", "PASS OLD"]

LEVELS = ["warning", "panic", "fatal"]
SMTPD_ACTIONS = ["reject", "reject_warning", "hold", "discard"]
CONTENT_ACTIONS = ["reject", "milter-reject", "hold", "discard"]
CONTENT_PARTS = ["header", "body", "END-OF-MESSAGE"]

EVENT_COLUMNS = [
    "seq", "ts", "day", "host", "service", "pid", "qid", "kind", "payload",
    "client", "sender", "size", "recipient", "orig_to", "relay", "delay", "tls",
    "status_text", "action", "stage", "reason", "ip", "port",
]


def _nz(c: Column) -> Column:
    return F.when(c != "", c)


def _as_of_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def scan_log_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read log files into ``(seq, file, value)`` keeping the order of lines.

    Files follow the order of ``paths``, and of their names where one path holds several.
    Within a file, the split's byte offset plus the row's position inside its split keep
    the order across splits, so no global sort is needed:
    ``seq = rank * 2**46 + split_start + row_in_split`` (a split of n bytes holds fewer
    than n lines, so splits never overlap). The position inside a split comes from a
    monotonically increasing id taken at the scan, less the smallest id of that split.
    """
    scans = [
        spark.read.text(path).select(
            F.lit(i).alias("path"),
            # Names come from the scan itself: other listings write the same file in another form.
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("mid"),
            "value",
        )
        for i, path in enumerate(paths)
    ]
    raw = reduce(DataFrame.union, scans)
    starts = raw.groupBy("path", "file", "block").agg(F.min("mid").alias("first_mid"))
    # One row for each file.
    ranks = starts.select("path", "file").distinct().withColumn("rank", F.row_number().over(Window.orderBy("path", "file")).cast("long") - 1)
    seq = F.col("rank") * F.lit(2**46) + F.col("block") + (F.col("mid") - F.col("first_mid"))
    placed = raw.join(starts.join(ranks, ["path", "file"]), ["path", "file", "block"])
    return placed.select(seq.cast("bigint").alias("seq"), "file", "value")


def dated_lines(lines: DataFrame, as_of, dedupe: bool = True) -> DataFrame:
    """Dated syslog lines: ``(seq, ts, day, host, rest)`` of any program.

    ``lines`` has ``seq`` and ``value``; rows repeated with the same ``seq``
    are re-shipped copies and count once (streams de-duplicate themselves,
    within their watermark, so they pass ``dedupe=False``).
    """
    d = _as_of_date(as_of)
    # De-duplicate first: the shuffle on seq that copies need anyway also
    # spreads the pattern work over all tasks, however the input is split.
    unique = lines.select(F.col("seq").cast("bigint").alias("seq"), "value")
    if dedupe:
        unique = unique.dropDuplicates(["seq"])
    # <pri> and version come first, then one word of ISO time or three of month, day and time.
    text = F.when(F.startswith("value", F.lit("<")), F.regexp_replace("value", r"^<\d{1,3}>(\d+ +)?\s*", "")).otherwise(F.col("value"))
    # Days below ten stand behind two blanks. Without them most lines can be cut at single blanks, which needs no pattern.
    single = F.when(F.substring("text", 4, 2) == "  ", F.concat(F.substring("text", 1, 4), F.substring("text", 6, 2**31 - 1))).otherwise(F.col("text"))
    iso = (F.substring("text", 5, 1) == "-") & F.substring("text", 1, 4).rlike(r"^\d{4}$")
    cut = with_lateral(unique.select("seq", text.alias("text")), iso=iso, single=single)
    iso, wide = F.col("iso"), F.concat(F.substring_index("single", " ", 5), F.lit(" ")).contains("  ")
    cut = with_lateral(cut, words=F.when(iso, F.split("text", " ", 3)).when(wide, F.split("text", " +", 5)).otherwise(F.split("single", " ", 5)))
    w = lambda i: F.get("words", F.lit(i))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), w(0)).cast("int")
    year = F.lit(d.year) - F.when(month > d.month, 1).otherwise(0)
    stamp = F.when(iso, F.substring(w(0), 1, 19)).when(
        (month > 0) & w(2).rlike(r"^\d\d:\d\d:\d\d$"),
        F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), F.lpad(w(1), 2, "0"), F.lit("T"), w(2)),
    )
    out = cut.select(
        "seq",
        stamp.try_cast("timestamp_ntz").alias("ts"),
        F.when(iso, w(1)).otherwise(w(3)).alias("host"),
        F.when(iso, w(2)).otherwise(w(4)).alias("rest"),
    )
    return out.where("ts IS NOT NULL AND rest <> ''").withColumn("day", F.to_date("ts"))


def _after(text: Column, mark: str) -> Column:
    """What follows the first ``mark``; empty without it."""
    return F.when(F.instr(text, mark) > 0, F.ltrim(text.substr(F.instr(text, mark) + len(mark), F.lit(2**31 - 1)))).otherwise("")


def _field(text: Column, name: str) -> Column:
    """The value of ``name=`` among fields separated by commas, or null."""
    return _nz(F.regexp_extract(text, rf"(?:^|, *){name}=([^,]*)", 1))


def mail_lines(dated: DataFrame, syslog_name: str = "postfix") -> DataFrame:
    """Mail-system lines with ``service, pid, qid, payload`` split off."""
    rest = F.col("rest")
    untagged = F.when(rest.contains(" [ID "), F.regexp_replace(rest, r"^(\S+) \[ID [^\]]*\] ", "$1 ")).otherwise(rest)
    tagged = dated.where(F.col("rest").startswith("postfix") | F.col("rest").startswith(syslog_name))
    # The program is a path with a process id in brackets, then the message after a blank.
    words = with_lateral(tagged.withColumn("rest", untagged), program=F.substring_index("rest", " ", 1))
    words = with_lateral(
        words,
        name=F.substring_index(F.translate("program", "[]:", "   "), " ", 1),
        pid=F.regexp_extract("program", r"^[^\[\]:]*[\[\]:]+([^\[\]:]*)", 1).try_cast("bigint"),
        message=_after(F.col("rest"), " "),
    )
    name, pid, message = F.col("name"), F.col("pid"), F.col("message")
    service = F.when(F.substring_index(name, "/", 1).isin("postfix", syslog_name) & name.contains("/") & pid.isNotNull(), F.substring_index(name, "/", -1))
    service = service.when(name.isin("postfix", "postfix-script"), name)
    body = F.when(message.startswith("- "), F.regexp_replace(message, "^- +", "")).otherwise(message)
    split = with_lateral(words, service=service, body=body).where("service IS NOT NULL")
    split = with_lateral(split, first=F.substring_index("body", ":", 1))
    known = F.col("first").rlike(QUEUE_ID) & F.contains("body", F.lit(":"))
    return split.select(
        "seq", "ts", "day", "host", "service", "pid",
        F.when(known, F.col("first")).alias("qid"),
        F.trim(F.when(known, _after(F.col("body"), ":")).otherwise(F.col("body"))).alias("payload"),
    )


# A screening line: an action, a client "[address]:port", and more.
SCREENING = r"^(.*?)\[([^\]]+)\]:(\d+)[,:]?(.*)$"


def postscreen_parts(parts: Column) -> Column:
    """(action, ip, port, detail) from the groups of a ``SCREENING`` line.

    The action is what stands before the client, without the linking words and
    measurements (``from``, ``for``, ``after 2.3 from``) in between.
    """
    action = F.regexp_replace(F.trim(parts[0]), r"( \d+)? after .*$| (from|for)$", "")
    fields = F.struct(action.alias("action"), parts[1].alias("ip"), parts[2].alias("port"), F.trim(parts[3]).alias("detail"))
    return F.when(parts[0].isNotNull() & (parts[0] != ""), fields)


def classify(ml: DataFrame) -> DataFrame:
    """Add ``kind`` (first matching rule) and the fields of that kind.

    The rules are spread over several lateral steps: the JVM compiles only methods
    under 8,000 bytes, and each step becomes one method that runs for every line.
    """
    p, s = F.col("payload"), F.col("service")
    smtpd_family = s.isin("smtpd", "postscreen", "pickup")
    queue = s.isin("qmgr", "nqmgr")
    # "word: more" opens warnings and actions; "key=value, ..., status=word (text)" reports a delivery.
    ml = with_lateral(
        ml,
        _word=F.substring_index(p, ":", 1),
        _more=_after(p, ":"),
        _fields=F.when(p.startswith("to=<") & p.contains(" status="), F.substring_index(p, " status=", 1)),
        _status=_after(p, " status="),
        _parts=F.when(s == "postscreen", match_groups(p, SCREENING, 4)),
    )
    word, more, fields, status = (F.col(c) for c in ("_word", "_more", "_fields", "_status"))
    ml = with_lateral(
        ml,
        _screen=F.when(s == "postscreen", postscreen_parts(F.col("_parts"))),
        _result=F.when(fields.isNotNull(), F.regexp_extract(status, "^[a-z]+", 0)),
        _part=F.substring_index(more, " ", 1),
        _tls_client=F.when((s == "smtpd") & (p.contains("SSL") | p.contains("STARTTLS")), F.regexp_extract(p, r" from (\S+\])", 1)),
    )
    screen, result, part, tls_client = (F.col(c) for c in ("_screen", "_result", "_part", "_tls_client"))
    kind = (
        F.when(word.isin(LEVELS) & (more != ""), word)
        .when((s == "cleanup") & word.isin(CONTENT_ACTIONS) & part.isin(CONTENT_PARTS), "content_action")
        .when(s == "master", "master")
        .when(
            smtpd_family,
            F.when(p.startswith("client=") | ((s == "pickup") & (p.startswith("sender=") | p.startswith("uid="))), "received")
            .when(word.isin(SMTPD_ACTIONS), "smtpd_action")
            .when(tls_client != "", "tls_error")
            .when((s == "smtpd") & p.startswith("connect from "), "connect")
            .when((s == "smtpd") & p.startswith("disconnect from "), "disconnect")
            .when(screen.isNotNull(), "postscreen"),
        )
        .when(
            fields.isNotNull(),
            F.when((result == "sent") & status.contains("forwarded as "), "forwarded").when(result.isin("sent", "deferred", "bounced"), result),
        )
        .when(
            queue,
            F.when(p.startswith("from=<") & _field(p, "size").isNotNull(), "sized")
            .when(p.endswith("status=expired, returned to sender"), "expired")
            .when(p == "removed", "removed"),
        )
        .when((s == "smtp") & p.startswith("connect to ") & (_after(p, "]") != ""), "smtp_exception")
    )
    # Where recognition gave up, for lines left without a kind.
    stage = (
        F.when(s == "cleanup", "cleanup").when(smtpd_family, s).when(fields.isNotNull(), "delivery_status").when(queue, "qmgr").when(s == "smtp", "smtp").otherwise("service")
    )
    # The kind is computed in a lateral step so that filters on it (reports,
    # streams) read the column instead of copying the whole rule ladder.
    k = with_lateral(ml, kind=kind)
    kc = F.col("kind")
    delivered = kc.isin("sent", "forwarded", "deferred", "bounced")
    acted = kc.isin("smtpd_action", "content_action")
    address = lambda text, name: F.when(text.contains(f"{name}=<"), F.regexp_extract(text, rf"\b{name}=<([^>]*)>", 1))
    # An smtpd action reads "STAGE from client: text", a content action "part text from client; from=<...".
    actor = _after(more, " from ")
    before_sender = F.substring_index(p, "; from=", 1)
    content_client = F.regexp_extract(before_sender, r" from (\S+\])[^\]]*$", 1)
    # The port stands behind the address or, in brackets, at the end.
    failure = F.regexp_replace(_after(p, "]"), r"^:\d*:? *| \(port \d+\)$", "")
    client = (
        F.when(kc == "received", F.when(s == "pickup", "pickup").otherwise(_field(p, "client")))
        .when(kc == "smtpd_action", _nz(F.substring_index(actor, ": ", 1)))
        .when(kc == "content_action", _nz(content_client))
        .when(kc == "tls_error", tls_client)
        .when(kc.isin("connect", "disconnect"), _after(p, " from "))
    )
    reason = (
        F.when(kc.isin(LEVELS), more)
        .when(kc == "content_action", _after(more, " "))
        .when(kc == "smtpd_action", _nz(_after(actor, ": ")))
        .when(kc == "tls_error", F.replace(p, F.concat(F.lit(" from "), tls_client), F.lit("")))
        .when(kc == "smtp_exception", failure)
        .when(kc == "postscreen", _nz(screen["detail"]))
        .when(kc == "master", p)
    )
    k = with_lateral(k, client=client, reason=reason)
    k = with_lateral(
        k,
        relay=F.when(delivered, F.regexp_replace(_field(fields, "relay"), r":\d+$", ""))
        .when(kc == "smtp_exception", F.concat(F.substring_index(_after(p, "connect to "), "]", 1), F.lit("]"))),
        delay=F.when(delivered, _field(fields, "delay").try_cast("decimal(20,6)")),
        tls=F.when(delivered & fields.contains("tls="), _field(fields, "tls")),
    )
    return k.select(
        "seq", "ts", "day", "host", "service", "pid", "qid", "kind", "payload",
        "client",
        F.when(acted | kc.isin("sized", "expired"), address(p, "from")).alias("sender"),
        F.when(kc == "sized", _field(p, "size").try_cast("bigint")).alias("size"),
        F.when(delivered | acted, address(p, "to")).alias("recipient"),
        F.when(delivered, _nz(address(fields, "orig_to"))).alias("orig_to"),
        "relay", "delay", "tls",
        F.when(delivered, F.substr(status, F.length(result) + 1)).alias("status_text"),
        F.when(acted, word).when(kc == "postscreen", screen["action"]).alias("action"),
        F.when(acted, part).alias("stage"),
        "reason",
        F.when(kc == "postscreen", screen["ip"]).alias("ip"),
        F.when(kc == "postscreen", screen["port"].try_cast("int")).alias("port"),
        F.when(kc.isNull(), stage).alias("giveup_stage"),
    )


def mail_events(lines: DataFrame, as_of, syslog_name: str = "postfix", dedupe: bool = True) -> DataFrame:
    """The full typed event table (all fields), one row per mail-system line."""
    return classify(mail_lines(dated_lines(lines, as_of, dedupe), syslog_name))


def materialize(events: DataFrame) -> DataFrame:
    """Write the event table to the shared checkpoint folder and read it back."""
    return write_and_read(events, "events")


def ingest_view(events: DataFrame) -> DataFrame:
    """The published event-table columns."""
    return events.select("seq", "ts", "day", "host", "service", "pid", "qid", "kind")


def unparsed_lines(events: DataFrame) -> DataFrame:
    """Mail-system lines whose kind is null, with where recognition gave up."""
    return events.where(F.col("kind").isNull()).select(
        "seq", "host", "service", "payload", F.col("giveup_stage").alias("stage")
    )


def resolve_client_domain(col: str = "client") -> Column:
    """Folded domain of a client text ('pickup' stays 'pickup')."""
    c = F.col(col)
    return F.when(c == "pickup", c).otherwise(resolve_host(c))


def _commits(spark: SparkSession, folder: str) -> list[int]:
    """The last ``seq`` of each commit of the event table at ``folder``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/events/upto=*")
    found = pattern.getFileSystem(conf).globStatus(pattern) or []
    return sorted(int(f.getPath().getName().split("=")[1]) for f in found)


def ingest_lines(lines: DataFrame, folder: str, as_of, syslog_name: str = "postfix") -> None:
    """Add the events of all ``lines`` (seq, value) that are not in the table at ``folder`` yet.

    A run writes the lines that no rule understood, partitioned by stage, and then its events,
    partitioned by day, which appear in one step as the commit ``upto=SEQ``. The next run starts
    behind the last ``seq`` committed; what a run left that stopped before its commit is never read.
    """
    spark = lines.sparkSession
    new = lines.where(F.col("seq") > max(_commits(spark, folder), default=-1))
    last = new.agg(F.max("seq")).head()[0]
    if last is not None:
        events = materialize(mail_events(new, as_of, syslog_name))
        write_parts(unparsed_lines(events), f"{folder}/unparsed/upto={last}", "stage")
        staged = f"{folder}/_staging-{uuid.uuid4().hex}"
        write_parts(ingest_view(events), staged, "day")
        publish(spark, staged, f"{folder}/events/upto={last}")


def _read_commits(spark: SparkSession, folder: str, table: str, columns: str) -> DataFrame:
    commits = [f"{folder}/{table}/upto={last}" for last in _commits(spark, folder)]
    if not commits:
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(f"{columns}, upto bigint").option("basePath", f"{folder}/{table}").parquet(*commits)
    return rows.select([c.split()[0] for c in columns.split(", ")])


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """The event table of ``ingest_lines``; a filter on ``day`` reads only those days."""
    return _read_commits(spark, folder, "events", "seq bigint, ts timestamp_ntz, day date, host string, service string, pid bigint, qid string, kind string")


def read_unparsed(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that no rule understood, of all commits of ``ingest_lines``."""
    return _read_commits(spark, folder, "unparsed", "seq bigint, host string, service string, payload string, stage string")
