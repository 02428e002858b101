"""Store rules on small hand-made stores (all rows are made up for the test)."""

import datetime as dt

import pytest

from mailspark.operators import folders as fo
from mailspark.operators import retention as rt
from mailspark.sources.mailstore import Store, filetime_to_timestamp, timestamp_to_filetime

NAME, CLASS, MOD = 805371935, 907214879, 805830720


@pytest.fixture(scope="module")
def store(spark):
    # Two mailboxes share folder ids; mb2 has a corrupt cycle (30 <-> 31) under nothing.
    folders = [
        ("mb1", 1, None), ("mb1", 9, 1), ("mb1", 11, 9), ("mb1", 14, 9), ("mb1", 100, 11), ("mb1", 101, 100),
        ("mb1", 102, 14), ("mb1", 13, 9), ("mb1", 13, 9),
        ("mb2", 1, None), ("mb2", 9, 1), ("mb2", 11, 9), ("mb2", 30, 31), ("mb2", 31, 30), ("mb2", 14, 11),
    ]
    names = [("mb1", 1, "Root"), ("mb1", 9, "Top"), ("mb1", 11, "Deleted Items"), ("mb1", 14, "Drafts"),
             ("mb1", 100, "Old"), ("mb1", 102, "Sub"), ("mb1", 13, "Inbox"), ("mb2", 9, "Top"),
             ("mb2", 11, "Deleted Items"), ("mb2", 14, "Drafts")]
    notes = [(m, f) for m, f, _ in folders if f not in (1, 9)]
    fprops = [(m, f, NAME, n, None) for m, f, n in names] + [(m, f, CLASS, "IPF.Note", None) for m, f in set(notes)]
    cutoff = dt.datetime(2024, 1, 1)
    old = timestamp_to_filetime(cutoff - dt.timedelta(seconds=1))
    edge = timestamp_to_filetime(cutoff)
    messages = [
        ("mb1", 1, 11, 10, 0, 0, "a"), ("mb1", 2, 100, 10, 1, 0, "b"), ("mb1", 3, 101, 10, 0, 0, None),
        ("mb1", 4, 14, 10, 0, 0, "d"), ("mb1", 5, 102, 10, 0, 0, "e"), ("mb1", 6, 11, 10, 0, 0, "f"),
        ("mb2", 1, 14, 10, 0, 0, "g"), ("mb2", 2, 30, 10, 0, 0, "h"), ("mb1", 1, 11, 10, 0, 0, "a"),
    ]
    mprops = [(m, i, MOD, None, old) for m, i, *_ in messages if (m, i) != ("mb1", 6)] + [("mb1", 6, MOD, None, edge)]
    s = Store.from_tables(
        spark.createDataFrame(folders, "mailbox string, folder_id bigint, parent_id bigint"),
        spark.createDataFrame(fprops, "mailbox string, folder_id bigint, proptag bigint, propval_str string, "
                                      "propval_long bigint"),
        spark.createDataFrame(messages, "mailbox string, message_id bigint, parent_fid bigint, message_size bigint, "
                                        "is_deleted int, read_state int, mid_string string"),
        spark.createDataFrame(mprops, "mailbox string, message_id bigint, proptag bigint, propval_str string, "
                                      "propval_long bigint"),
        spark.createDataFrame([("mb1", 13, "default", 3072), ("mb1", 13, "bob", 1)],
                              "mailbox string, folder_id bigint, username string, permission bigint"),
    )
    return s


def test_subtree_stays_in_mailbox_and_ends_on_cycles(store):
    got = {(r.mailbox, r.folder_id, r.depth) for r in fo.folder_subtree(store, 11).collect()}
    assert got == {("mb1", 11, 0), ("mb1", 100, 1), ("mb1", 101, 2), ("mb2", 11, 0), ("mb2", 14, 1)}
    cyc = {(r.mailbox, r.folder_id) for r in fo.folder_subtree(store, 30).collect()}
    assert cyc == {("mb2", 30), ("mb2", 31)}


def test_tree_paths(store):
    got = {(r.mailbox, r.folder_id): r.path for r in fo.folder_tree_paths(store).collect()}
    assert got[("mb1", 1)] == "" and got[("mb1", 9)] == "Top"
    assert got[("mb1", 100)] == "Top/Deleted Items/Old"
    assert got[("mb1", 101)] is None  # unnamed folder
    assert got[("mb2", 30)] is None  # never reaches the root


def test_retention_cutoff_and_drafts(store):
    got = {(r.mailbox, r.message_id) for r in rt.retention_candidates(store, 11, 30, "2024-01-31").collect()}
    # mb1/6 is modified exactly at the cutoff: not strictly before.
    # mb2/1 sits directly in Drafts (below Deleted Items there): skipped.
    assert got == {("mb1", 1), ("mb1", 2), ("mb1", 3)}
    top = {(r.mailbox, r.message_id) for r in rt.retention_candidates(store, 9, 30, "2024-01-31").collect()}
    # Directly in Drafts is skipped, a Drafts subfolder is not.
    assert ("mb1", 4) not in top and ("mb1", 5) in top


def test_purge_keeps_everything_else(store):
    msgs, props = rt.purge_messages(store, 11, 30, "2024-01-31")
    kept = {(r.mailbox, r.message_id) for r in msgs.collect()}
    assert kept == {("mb1", 4), ("mb1", 5), ("mb1", 6), ("mb2", 1), ("mb2", 2)}
    assert {(r.mailbox, r.message_id) for r in props.collect()} == kept


def test_permission_names(store):
    rows = {r.username: r for r in fo.folder_permissions(store).collect()}
    assert rows["default"].permissions == "foldervisible,freebusysimple,storeowner,all"
    assert rows["default"].permission is None and rows["default"].permission_hex == "0xc00"
    assert rows["default"].rights == ["foldervisible", "freebusysimple"]
    assert rows["bob"].permission == "readany"


def test_filetime_round_trip(spark):
    t = dt.datetime(2023, 7, 1, 12, 30, 45)
    got = spark.range(1).select(filetime_to_timestamp(
        __import__("pyspark.sql.functions", fromlist=["lit"]).lit(timestamp_to_filetime(t))).alias("t")).collect()
    assert got[0].t == t


def _walk_up(parents, f):
    """Brute-force ancestor line of ``f``: itself first, ending at a root, a missing parent or a repeat."""
    chain = [f]
    while True:
        up = parents.get(chain[-1], "missing")
        if up is None:
            return chain, True
        if up == "missing" or up not in parents or up in chain:
            return chain, False
        chain.append(up)


def test_deep_trees_with_cycles_and_missing_parents_match_brute_force(spark):
    # Made-up folders: a 20-level chain (several doubling rounds), a folder whose
    # parent has no row, a cycle 60 <-> 61 with a child, and an unnamed folder 7.
    parents = {1: None, **{i: i - 1 for i in range(2, 22)}, 50: 49, 51: 50, 60: 61, 61: 60, 62: 61}
    names = {f: f"f{f}" for f in parents if f != 7}
    folders = spark.createDataFrame([("deep", f, p) for f, p in parents.items()],
                                    "mailbox string, folder_id bigint, parent_id bigint")
    fprops = spark.createDataFrame([("deep", f, NAME, n, None) for f, n in names.items()],
                                   "mailbox string, folder_id bigint, proptag bigint, propval_str string, "
                                   "propval_long bigint")
    none = spark.createDataFrame([], "mailbox string, message_id bigint, parent_fid bigint, message_size bigint, "
                                     "is_deleted int, read_state int, mid_string string")
    mprops = spark.createDataFrame([], "mailbox string, message_id bigint, proptag bigint, propval_str string, "
                                       "propval_long bigint")
    s = Store.from_tables(folders, fprops, none, mprops)

    roots = [5, 50, 61, 99]
    got = {(r.root_id, r.folder_id, r.depth) for r in fo.subtrees(s, roots).collect()}
    want = set()
    for f in parents:
        chain, _ = _walk_up(parents, f)
        want |= {(r, f, chain.index(r)) for r in roots if r in chain}
    assert got == want
    assert (5, 21, 16) in got and (61, 62, 1) in got and (61, 60, 1) in got

    paths = {r.folder_id: r.path for r in fo.folder_tree_paths(s).collect()}
    for f in parents:
        chain, rooted = _walk_up(parents, f)
        below = [names.get(x) for x in reversed(chain[:-1])]
        want_path = None if not rooted or None in below else "/".join(below)
        assert paths[f] == want_path, f
    assert paths[1] == "" and paths[6] == "f2/f3/f4/f5/f6" and paths[8] is None
