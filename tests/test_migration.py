"""Migration plan and groups. All accounts, grants and lists are made up for the test."""

from mailspark.operators import migration

USERS = "id long, username string, maildir string"


def test_plan_gives_every_line_its_next_step(spark):
    listed = ["# mailbox,source", "no address here", "@a.test, AB01 ", "Ann@a.test,ann", "ann@A.test,ann,0", "bo@a.test,BO", "bo2@a.test,ff09,1", "cy@a.test,Ab02,1", "dee@a.test,dee,", "eve@a.test", "@a.test,AB01,1"]
    details = {"1": ["Username:\t\tann", "Store GUID:\t\tAB01"], "2": ["Username:\t\tdee", "Emailaddress:\t\td@a.test"], "3": ["Username:\t\tbo", "Store GUID:\t\tAB02"], "4": ["Username:\t\tann", "Store GUID:\t\tAA00"]}
    lines = spark.createDataFrame(list(enumerate(listed)), "seq long, value string")
    files = spark.createDataFrame([(f, v) for f, rows in details.items() for v in rows], "file string, value string")
    users = spark.createDataFrame([(1, "ANN@a.test", "/m/1"), (2, "cy@a.test", ""), (3, "dee@a.test", "/m/3")], USERS)
    plan = migration.migration_plan(lines, files, users)
    assert sorted(map(tuple, plan.collect())) == [
        (2, "@a.test", "public", "ab01", "import"), (3, "Ann@a.test", "login", "aa00", "import"), (4, "ann@A.test", "login", "aa00", "repeat"),
        (5, "bo@a.test", "login", None, "no_source"), (6, "bo2@a.test", "guid", "ff09", "no_source"), (7, "cy@a.test", "guid", "ab02", "create"),
        (8, "dee@a.test", "login", None, "no_source"), (9, "eve@a.test", "login", None, "no_source"), (10, "@a.test", "public", "ab01", "repeat"),
    ]


def test_groups_follow_grants_over_any_distance(spark):
    chain = [f"u{i:02}@a.test" for i in range(20)]
    users = [(i + 1, u.upper() if i % 2 else u, "/m") for i, u in enumerate(chain)] + [(50, "solo@a.test", "/m"), (51, "list@a.test", ""), (0, "admin", "/m"), (52, "Solo@a.test", "/m"), (53, "pair@a.test", "/m"), (54, "äpair@a.test", "/m")]
    grants = [(a, b, 1) for a, b in zip(chain[1:], chain)] * 2 + [("solo@a.test", u, 1) for u in ("default", "list@a.test", "admin", "solo@a.test")]
    grants += [("solo@a.test", chain[0], 0), ("ÄPAIR@a.test", "Pair@a.test", 2), ("list@a.test", chain[0], 1), ("list@a.test", "solo@a.test", 1)]
    messages = [(chain[0], 1, 10), (chain[0], 1, 10), (chain[19], 1, 5), (chain[3], 2, None), ("solo@a.test", 1, None), ("list@a.test", 1, 99)]
    groups = migration.migration_groups(
        spark.createDataFrame(users, USERS), spark.createDataFrame(grants, "mailbox string, username string, permission long"),
        spark.createDataFrame(messages, "mailbox string, message_id long, message_size long"),
    )
    want = [(u, chain[0], 20, 15) for u in chain] + [("solo@a.test", "solo@a.test", 1, 0), ("pair@a.test", "pair@a.test", 2, 0), ("äpair@a.test", "pair@a.test", 2, 0)]
    assert sorted(map(tuple, groups.collect())) == sorted(want)
