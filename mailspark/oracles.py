"""Reference SQL (DuckDB dialect) of the jobs that have it, by query name.

Each statement lives beside its query's code; this module only gathers
them.  Statements read the shipped tables as views named after them.
"""

from __future__ import annotations

from mailspark.operators import folders, retention

ORACLE_SQL: dict[str, str] = {
    "folder_list": folders.FOLDER_LIST_SQL,
    "folders_with_permissions": folders.FOLDERS_WITH_PERMISSIONS_SQL,
    "permission_search": folders.PERMISSION_SEARCH_SQL,
    "folder_subtree": folders.FOLDER_SUBTREE_SQL,
    "folder_message_counts": folders.FOLDER_MESSAGE_COUNTS_SQL,
    "mailbox_totals": folders.MAILBOX_TOTALS_SQL,
    "typed_properties": folders.TYPED_PROPERTIES_SQL,
    "retention_candidates": retention.RETENTION_CANDIDATES_SQL,
    "junk_training_set": retention.JUNK_TRAINING_SET_SQL,
    "ham_training_set": retention.HAM_TRAINING_SET_SQL,
    "spam_header_routing": retention.SPAM_HEADER_ROUTING_SQL,
    "move_messages": retention.MOVE_MESSAGES_SQL,
    "orphan_datafiles": retention.ORPHAN_DATAFILES_SQL,
}
