"""Algorithms on the co-membership graph, where two nodes are adjacent if they share a group.

Each takes `groups`: one row per group, with a unique `group` id and `members`, an array of
distinct, non-null node ids.
"""
