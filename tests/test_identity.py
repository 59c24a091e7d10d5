"""Identity groups against a brute-force union-find."""

from tierhouse import model
from tierhouse.functions import text
from tierhouse.plans import identity
from tierhouse.sources.tables import read_table


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _check(spark, df):
    got = {r["cst_id"]: (r["group_id"], r["group_size"]) for r in identity.customer_identity_groups(df).collect()}
    rows = df.select("cst_id", text.identity_key("cst_key", model.ERP_CUSTOMER_PREFIX).alias("k")).collect()
    nodes = {r["cst_id"] for r in rows if r["cst_id"] is not None}
    pairs = [(r["cst_id"], r["k"]) for r in rows if r["cst_id"] is not None and r["k"] is not None]
    assert got == _union_find(pairs, nodes)


def test_groups_on_odd_table(spark, odd_dir):
    _check(spark, read_table(spark, odd_dir, "crm_cust_info"))


def test_long_chain_and_hot_key(spark):
    # Made-up customer records: a 60-link chain of shared keys, one key shared by 300
    # ids, keys that differ only by spaces, dashes, case or a NAS prefix, and blanks.
    rows = [(i, f"CH{i // 2:04d}") for i in range(120)] + [(i + 1, f"CH{i // 2:04d}") for i in range(0, 118, 2)]
    rows += [(1000 + i, "HOT-KEY") for i in range(300)] + [(2000, " nashotkey "), (2001, "Hot-Key")]
    rows += [(3000, None), (3001, ""), (3002, "   "), (None, "HOTKEY")]
    df = spark.createDataFrame(
        [(i, k, None, None, None, None, None) for i, k in rows], model.BRONZE_SCHEMAS["crm_cust_info"]
    )
    _check(spark, df)
