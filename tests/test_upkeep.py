"""Check rule updates, receipt imports, student merges and general ledger posting against plain Python."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bursar.operators.analysis import general_ledger
from bursar.operators.analysis import jobs as analysis
from bursar.operators.intake import jobs as intake
from bursar.operators.intake import receipts
from bursar.operators.posting import jobs as posting
from bursar.operators.posting.adjustments import RuleViolationError, Rule
from bursar.schema import LEDGER_TABLES, TABLES_BY_NAME
from bursar.sources.store import open_store
from bursar.sources.tables import open_ledger
from tests.one_by_one import (
    compute_balance,
    normalize_text,
    deduplicate_and_sort,
    overdue_fine,
    read_line,
    get_stored_ids,
)
from tests.tables import (
    NOW,
    TODAY,
    assert_same_rows,
    due,
    read_tables,
    collect_values,
    write_tables,
)


def test_rules_are_applied_in_order(spark, source, tmp_path):
    rules = [
        lambda d: d["amount_paid"] is None and {"amount_paid": 0},
        lambda d: d["balance"] > 0
        and TODAY.replace(day=1) <= d["due_date"] <= TODAY
        and {"due_date": d["due_date"] + timedelta(days=30)},
        lambda d: d["balance"] > 0 and d["due_date"] < TODAY and {"status": "Overdue"},
        lambda d: d["balance"] <= 0 and {"status": "Paid", "late_fine": 0},
    ]
    dues = [
        {**d, "balance": compute_balance(d), "rules_matched": 0, "change_count": 0}
        for d in read_tables(source)["dues"]
    ]
    for row in dues:
        for updates in filter(None, (rule(row) for rule in rules)):
            if updates.get("status") == "Overdue" and row["status"] not in (
                None,
                "Overdue",
            ):
                updates["late_fine"] = overdue_fine(row)
            if {**row, **updates} != row:
                row.update(
                    updates, change_count=row["change_count"] + 1, last_updated=NOW
                )
            row.update(
                balance=compute_balance(row), rules_matched=row["rules_matched"] + 1
            )
    assert_same_rows(posting.adjust_dues_by_rule(spark, source, str(tmp_path)), dues)
    assert_same_rows(open_ledger(spark, str(tmp_path))["dues"], dues)


@pytest.mark.parametrize(
    ("values", "fault"),
    [
        ({"status": "'Lost'"}, "status breaks the rule enum"),
        ({"due_date": "NULL"}, "due_date breaks the rule not_null"),
        ({"total_fee": "total_fee * 1000000"}, "total_fee breaks the rule type"),
        ({"amount_paid": "-99999999"}, "balance does not fit"),
    ],
)
def test_column_constraint_violation_aborts_entire_run(spark, tmp_path, values, fault):
    source = write_tables(tmp_path, dues=[due(1), due(2)])
    rules = [Rule("true", {"late_fine": "1"}), Rule("due_id = 2", values)]
    with pytest.raises(RuleViolationError, match=fault):
        posting.adjust_dues_by_rule(spark, source, source, rules)
    assert open_ledger(spark, source).version == 0


def test_receipt_import_matches_sequential_reference_and_is_idempotent(
    spark, source, tmp_path
):
    tables = read_tables(source)
    dues_by_student_fee = defaultdict(list)
    outcomes = []
    stored_ids = get_stored_ids(tables)
    payments = tables["payments"]
    seen_receipts = {normalize_text(row["receipt_no"]) for row in payments}
    last_id = max(stored_ids["payments"], default=0)
    for row in tables["dues"]:
        row["due_changed"] = False
        dues_by_student_fee[row["student_id"], row["fee_id"]].append(row)
    lines = [
        line
        for line in deduplicate_and_sort(tables["load_lines"], "line_id")
        if line["target_table"] == "payments"
    ]
    for parsed in map(read_line, lines):
        row, outcome = parsed.values, defaultdict(lambda: None, parsed.line)
        dues = dues_by_student_fee[row.get("student_id"), row.get("fee_id")]
        outcomes.append(outcome)
        if parsed.broken:
            outcome["outcome"] = "INVALID" if parsed.table else "MALFORMED"
        elif (
            row["student_id"] not in stored_ids["students"]
            or row["fee_id"] not in stored_ids["fee_structure"]
        ):
            outcome["outcome"] = "ORPHAN"
        elif normalize_text(row["receipt_no"]) in seen_receipts or len(dues) > 1:
            outcome["outcome"] = (
                "DUPLICATE"
                if normalize_text(row["receipt_no"]) in seen_receipts
                else "AMBIGUOUS_DUE"
            )
        else:
            seen_receipts.add(normalize_text(row["receipt_no"]))
            payments.append(
                {**row, "payment_id": (last_id := last_id + 1), "created_at": NOW}
            )
            for due_row in dues:
                updates = (
                    {"status": "Partial"} if (due_row["amount_paid"] or 0) > 0 else {}
                )
                if due_row["amount_paid"] is not None and compute_balance(due_row) <= 0:
                    updates = {"status": "Paid", "late_fine": 0}
                if {**due_row, **updates} != due_row:
                    due_row.update(updates, due_changed=True, last_updated=NOW)
                outcome.update(due_row)
            outcome.update(outcome="INSERTED", payment_id=last_id)

    for _ in range(2):
        assert_same_rows(intake.import_receipts(spark, source, str(tmp_path)), outcomes)
    ledger = open_ledger(spark, str(tmp_path))
    assert_same_rows(ledger["payments"], payments)
    assert_same_rows(ledger["dues"], tables["dues"])
    assert_same_rows(
        ledger[receipts.QUARANTINE_TABLE],
        [row for row in outcomes if row["outcome"] != "INSERTED"],
    )


def test_merge_reassigns_rows_to_surviving_student_and_is_idempotent(
    spark, source, tmp_path
):
    tables = read_tables(source)
    clusters = collect_values(
        analysis.student_identity_clusters(spark, source), "student_id", "cluster_id"
    )
    max_id_by_cluster = {cluster_id: student_id for student_id, cluster_id in clusters}
    survivor_by_student = {
        student_id: max_id_by_cluster[cluster_id] for student_id, cluster_id in clusters
    }
    cluster_sizes = Counter(survivor_by_student.values())
    accounts = {
        survivor_id: Counter(student_id=survivor_id, records_merged=size - 1)
        for survivor_id, size in cluster_sizes.items()
    }

    def reassign_to_survivor(row: dict) -> Counter:
        row["student_id"] = survivor_by_student.get(
            row["student_id"], row["student_id"]
        )
        return accounts.get(row["student_id"], Counter())

    fee_counts = Counter()
    seen_application_keys = set()
    retained_applications = []
    for row in tables["dues"]:
        account = reassign_to_survivor(row)
        fee_counts[row["student_id"], row["fee_id"]] += 1
        account.update(
            due_count=1,
            billed=row["total_fee"],
            repeated_fees=fee_counts[row["student_id"], row["fee_id"]] == 2,
        )
    for row in tables["payments"]:
        reassign_to_survivor(row).update(payment_count=1, received=row["amount_paid"])
    applications = tables["scholarship_applications"]
    for row in sorted(
        applications, key=lambda r: (r["status"] != "Approved", r["application_id"])
    ):
        account = reassign_to_survivor(row)
        if (
            account
            and (row["student_id"], row["scholarship_id"]) in seen_application_keys
        ):
            account["applications_set_aside"] += 1
        else:
            account.update(
                application_count=1,
                awarded=(row["awarded_amount"] or 0) * (row["status"] == "Approved"),
            )
            seen_application_keys.add((row["student_id"], row["scholarship_id"]))
            retained_applications.append(row)
    tables["scholarship_applications"] = retained_applications
    tables["students"] = [
        row for row in tables["students"] if row["student_id"] in accounts
    ]

    snapshots = []
    for _ in range(2):
        assert_same_rows(
            intake.merge_student_records(spark, source, str(tmp_path)),
            accounts.values(),
        )
        snapshots.append(open_ledger(spark, str(tmp_path)))
    for name in TABLES_BY_NAME:
        assert_same_rows(snapshots[1][name], tables[name])
        assert snapshots[0].tables[name] == snapshots[1].tables[name]


def test_general_ledger_records_each_posting_once_and_balances(spark, source, tmp_path):
    tables, postings = read_tables(source), []
    fee_structures_by_id = {row["fee_id"]: row for row in tables["fee_structure"]}

    def add_postings(
        table: str, row: dict, posted_on, debits: dict, credits: dict
    ) -> None:
        source_fields = {
            "source_table": table,
            "source_id": row[TABLES_BY_NAME[table].id],
            "posted_on": posted_on,
        }
        postings.extend(
            {**source_fields, "account": account, "debit": amount, "credit": 0}
            for account, amount in debits.items()
            if amount
        )
        postings.extend(
            {**source_fields, "account": account, "debit": 0, "credit": amount}
            for account, amount in credits.items()
            if amount
        )

    for row in tables["dues"]:
        fee_structure = fee_structures_by_id.get(row["fee_id"], {})
        fees = {
            account: fee_structure.get(f"{account.lower()}_fee") or 0
            for account in ("Lab", "Library", "Exam", "Tuition")
        }
        unrounded_shares = {
            account: row["total_fee"] * fees[account] / sum(fees.values())
            for account in list(fees)[:3]
            if sum(fees.values())
        }
        shares = {
            account: share.quantize(Decimal("0.01"), ROUND_HALF_UP)
            for account, share in unrounded_shares.items()
        }
        shares["Tuition"] = row["total_fee"] - sum(shares.values())
        add_postings(
            "dues", row, row["due_date"], {"Receivable": row["total_fee"]}, shares
        )
        add_postings(
            "dues",
            row,
            row["due_date"],
            {"Receivable": row["late_fine"]},
            {"Fines": row["late_fine"]},
        )
    for row in tables["payments"]:
        amount_paid = row["amount_paid"]
        add_postings(
            "payments",
            row,
            row["payment_date"],
            {row["payment_method"]: amount_paid},
            {"Receivable": amount_paid},
        )
    for row in tables["scholarship_applications"]:
        award, posted_on = (
            row["status"] == "Approved" and row["awarded_amount"],
            row["approved_date"] or row["applied_date"],
        )
        add_postings(
            "scholarship_applications",
            row,
            posted_on,
            {"Scholarships": award},
            {"Awards Payable": award},
        )

    for _ in range(2):
        trial_balance_df = analysis.general_ledger_posting(spark, source, str(tmp_path))
    assert_same_rows(
        open_store(spark, str(tmp_path))[general_ledger.JOURNAL_TABLE], postings
    )
    monthly_totals_df = trial_balance_df.groupBy("ledger_month").sum(
        "debits", "credits"
    )
    assert all(debits == credits for _, debits, credits in monthly_totals_df.collect())
