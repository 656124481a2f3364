"""Test connected components of linked contracts against a row-by-row set-merging reference."""

from collections import Counter

from duebook.plans.risk import linked_contract_groups
from tests.books import FEBRUARY, MARCH, read_book, make_snapshot, write_book
from tests.compare import to_multiset

LINK_COLUMNS = ("contract_number", "client_number", "system_id")


def reference_groups(snapshots):
    components = {}
    for row in snapshots:
        nodes = [
            (column, row[column])
            for column in LINK_COLUMNS
            if row[column] not in (None, "")
        ]
        merged = set().union(*(components.get(node, {node}) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    lost_contracts = {
        row["contract_number"]
        for row in snapshots
        if row["new_active_status"] == "Lost"
    }
    expected = Counter()
    for contract in {row["contract_number"] for row in snapshots}:
        component = components["contract_number", contract]
        members = {value for column, value in component if column == "contract_number"}
        expected[
            contract, min(members), len(members), len(members & lost_contracts)
        ] += 1
    return expected


def test_groups_match_reference_on_edge_case_data(spark, odd_dir):
    expected = reference_groups(read_book(odd_dir)["activity_log"])
    assert to_multiset(linked_contract_groups(spark, odd_dir)) == expected


def test_long_chain_and_high_degree_client_each_form_one_group(spark, tmp_path):
    chain_rows = [
        make_snapshot(contract, month, system_id=str(contract + offset))
        for contract in range(1000)
        for offset, month in enumerate((FEBRUARY, MARCH))
    ]
    # This client_number has the same value as a system_id in the chain, which must not link the groups.
    shared_client_rows = [
        make_snapshot(contract, MARCH, client_number=7) for contract in range(-1500, 0)
    ]

    groups_df = linked_contract_groups(
        spark, write_book(tmp_path, activity_log=chain_rows + shared_client_rows)
    )

    assert to_multiset(groups_df.select("group_id", "group_size")) == {
        (0, 1000): 1000,
        (-1500, 1500): 1500,
    }
