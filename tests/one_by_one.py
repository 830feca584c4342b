"""Plain Python reference implementations of the order-dependent jobs, processing one request at a time."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from operator import itemgetter

from bursar import schema
from tests.tables import NOW, TODAY


def normalize_text(text: str) -> str:
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)
    )
    return (
        unaccented.lower()
        .replace("ø", "o")
        .replace("đ", "d")
        .replace("ħ", "h")
        .replace("ł", "l")
    )


def match_choice(text: str | None, choices) -> str | None:
    return next(
        (
            choice
            for choice in choices
            if text and normalize_text(choice) == normalize_text(text)
        ),
        None,
    )


def deduplicate_and_sort(feed: list[dict], *order: str) -> list[dict]:
    return sorted(
        {row[order[-1]]: row for row in feed}.values(), key=itemgetter(*order)
    )


def find_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_balance(due: dict) -> Decimal | None:
    return None if due["amount_paid"] is None else due["total_fee"] - due["amount_paid"]


def overdue_fine(due: dict) -> Decimal | None:
    days_late = (TODAY - due["due_date"]).days
    return (
        None
        if due["late_fine"] is None
        else max(due["late_fine"], Decimal(100 * days_late))
    )


@dataclass
class PostingResult:
    dues: list[dict]
    outcomes: list[dict] = field(default_factory=list)
    added: list[dict] = field(default_factory=list)


def post_payments(
    tables, order=("requested_at", "request_id"), corrected=False
) -> PostingResult:
    """Post payment requests in order, returning the new payments in ``added``."""
    result = PostingResult(
        [
            {**d, "balance": compute_balance(d), "payments_posted": 0}
            for d in tables["dues"]
        ]
    )
    dues_by_student_fee = defaultdict(list)
    for due in result.dues:
        dues_by_student_fee[due["student_id"], due["fee_id"]].append(due)
    used_receipts = {
        normalize_text(payment["receipt_no"]) for payment in tables["payments"]
    }
    max_payment_id = max(
        (payment["payment_id"] for payment in tables["payments"]), default=0
    )

    for request in deduplicate_and_sort(tables["payment_requests"], *order):
        amount = request["amount"]
        receipt = request["receipt_no"]
        method = match_choice(request["payment_method"], schema.PAYMENT_METHODS)
        matches = dues_by_student_fee[request["student_id"], request["fee_id"]]
        due = (
            matches[0]
            if len(matches) == 1 and matches[0]["balance"] is not None
            else {}
        )
        message = None
        if len(matches) > 1:
            outcome = "AMBIGUOUS_DUE"
        elif not due:
            outcome = "NO_DUE"
            message = "ERROR: No due record found for this student/fee combination."
        elif amount is not None and amount > due["balance"]:
            outcome = "EXCEEDS_BALANCE"
            message = "ERROR: Payment amount exceeds outstanding balance."
        elif None in (amount, method, receipt) or amount <= 0 or len(receipt) > 30:
            outcome = "INVALID"
        elif normalize_text(receipt) in used_receipts:
            outcome = "DUPLICATE_RECEIPT"
        else:
            outcome = "OK"
            message = f"SUCCESS: Payment of Rs. {amount:.2f} recorded for student ID {due['student_id']}"
            used_receipts.add(normalize_text(receipt))
            due["amount_paid"] += amount
            is_paid = (
                due["amount_paid"] + (0 if corrected else amount) >= due["total_fee"]
            )
            due.update(
                balance=compute_balance(due), status="Paid" if is_paid else "Partial"
            )
            due.update(last_updated=NOW, payments_posted=due["payments_posted"] + 1)
            if corrected and is_paid:
                due["late_fine"] = 0
            payment_fields = {
                "amount_paid": amount,
                "payment_method": method,
                "payment_date": TODAY,
            }
            payment_fields.update(
                payment_id=max_payment_id + len(result.added) + 1,
                remarks=None,
                created_at=NOW,
            )
            result.added.append({**request, **payment_fields})
        due_state = {
            "balance_after": due.get("balance"),
            "status_after": due.get("status"),
        }
        response = {"outcome": outcome, "message": message, "due_id": due.get("due_id")}
        result.outcomes.append({**request, **response, **due_state})
    return result


def apply_edits(tables, order=("requested_at", "update_id")) -> PostingResult:
    """Apply due updates in order, returning rejected updates in ``outcomes`` and alerts in ``added``."""
    result = PostingResult(
        [
            {**d, "balance": compute_balance(d), "change_count": 0}
            for d in tables["dues"]
        ]
    )
    dues_by_id = {due["due_id"]: due for due in result.dues}
    for edit in deduplicate_and_sort(tables["due_updates"], *order):
        due = dues_by_id.get(edit["due_id"])
        changes = {
            name[4:]: v
            for name, v in edit.items()
            if name.startswith("new_") and v is not None
        }
        if "status" in changes:
            changes["status"] = match_choice(changes["status"], schema.DUE_STATUSES)
        if due is None or None in changes.values():
            result.outcomes.append(
                {**edit, "reason": "UNKNOWN_STATUS" if due else "UNKNOWN_DUE"}
            )
            continue
        updated_due = {**due, **changes}
        updated_due["balance"] = compute_balance(updated_due)
        if abs(updated_due["balance"] or 0) >= 10**8:
            result.outcomes.append({**edit, "reason": "BALANCE_OVERFLOW"})
            continue
        if updated_due["status"] == "Overdue" and due["status"] not in (
            None,
            "Overdue",
        ):
            updated_due["late_fine"] = overdue_fine(due)
            alert_fields = {
                "previous_status": due["status"],
                "days_late": (TODAY - due["due_date"]).days,
            }
            result.added.append({**edit, **updated_due, **alert_fields})
        if updated_due != due:
            due.update(
                updated_due, last_updated=NOW, change_count=due["change_count"] + 1
            )
    return result


def parse_json_fields(line: dict) -> dict[str, str | None] | None:
    """Return the JSON payload's fields as strings, or None if the line is malformed."""

    def reject_constant(text):
        raise ValueError(text)

    try:
        raw_fields = json.loads(
            line["payload"],
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    if line["target_table"] not in schema.TABLES_BY_NAME or not isinstance(
        raw_fields, dict
    ):
        return None
    typed_fields = json.loads(line["payload"])
    return {
        name: (
            text
            if isinstance(text, str | None)
            else json.dumps(typed_fields[name], separators=(",", ":"))
        )
        for name, text in raw_fields.items()
    }


def _parse_value(text: str, data_type: str):
    """Parse ``text`` as ``data_type``, raising ValueError if it is malformed or overflows the type."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        return bool(["false", "true"].index(text))
    if data_type == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if data_type.endswith("int") and re.fullmatch(r"-?\d+", text, re.ASCII):
        limit = 2 ** {"tinyint": 7, "smallint": 15, "bigint": 63}[data_type]
        if -limit <= int(text) < limit:
            return int(text)
    if data_type.startswith("decimal") and re.fullmatch(
        r"-?\d+(\.\d+)?", text, re.ASCII
    ):
        value = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
        )
        if abs(value) * 100 < 10 ** int(re.search(r"\d+", data_type)[0]):
            return value
    raise ValueError(text)


def _read(column: schema.Field, text: str | None) -> tuple[object, str | None]:
    """Return the parsed column value and the validation rule it violates, if any."""
    if text is None:
        return None, "not_null" if column.required else None
    try:
        value = _parse_value(text, column.type)
    except ValueError:
        return None, "type"
    if column.max_length and len(text) > column.max_length:
        return value, "length"
    if column.choices:
        value = match_choice(text, column.choices)
        return value, None if value else "enum"
    too_low = column.minimum and value < Decimal(column.minimum)
    too_high = column.maximum and value > Decimal(column.maximum)
    return value, "range" if too_low or too_high else None


@dataclass
class ParsedLine:
    line: dict
    table: schema.Table | None = None
    values: dict = field(default_factory=dict)
    broken: dict[str, str] = field(default_factory=dict)

    def keys(self) -> list[tuple]:
        return (
            get_unique_keys(self.table, self.values, self.broken) if self.table else []
        )


def get_unique_keys(table: schema.Table, row: dict, invalid_columns=()) -> list[tuple]:
    return [
        (name, *(normalize_text(str(row[column])) for column in columns))
        for name, columns in table.unique.items()
        if not any(column in invalid_columns for column in columns)
    ]


def read_line(line: dict) -> ParsedLine:
    raw_fields = parse_json_fields(line)
    if raw_fields is None:
        return ParsedLine(line, broken={"*": "malformed"})
    parsed = ParsedLine(line, schema.TABLES_BY_NAME[line["target_table"]])

    def parse_column(column: schema.Field, text: str | None) -> None:
        parsed.values[column.name], violated_rule = _read(column, text)
        if violated_rule:
            parsed.broken[column.name] = violated_rule

    for column in parsed.table.supplied:
        parse_column(column, raw_fields.get(column.name, column.default))
    for column in parsed.table.computed:
        addends, subtrahends = (
            [parsed.values[name] for name in operands]
            for operands in (column.adds, column.subtracts)
        )
        parse_column(
            column,
            (
                None
                if None in addends + subtrahends
                else str(sum(addends) - sum(subtrahends))
            ),
        )
    return parsed


def get_stored_ids(tables) -> dict[str, set[int]]:
    return {t.name: {row[t.id] for row in tables[t.name]} for t in schema.LEDGER_TABLES}


def load(tables, atomic=False) -> tuple[list[dict], dict[str, list[dict]]]:
    """Load the feed, returning each line with its outcome and new ID, plus the updated ledger."""
    stored_ids = get_stored_ids(tables)
    seen_keys = {
        key
        for t in schema.LEDGER_TABLES
        for row in tables[t.name]
        for key in get_unique_keys(t, row)
    }
    results = []
    for parsed in map(read_line, deduplicate_and_sort(tables["load_lines"], "line_id")):
        if parsed.broken:
            outcome = "INVALID" if parsed.table else "MALFORMED"
        elif any(
            parsed.values[key.name] not in stored_ids[key.parent]
            for key in parsed.table.foreign_keys
        ):
            outcome = "ORPHAN"
        else:
            outcome = "INSERTED" if seen_keys.isdisjoint(parsed.keys()) else "DUPLICATE"
            seen_keys.update(parsed.keys())
        results.append((parsed, {**parsed.line, "outcome": outcome, "new_id": None}))

    failed_statements = {
        row["statement_id"]
        for _, row in results
        if atomic and row["outcome"] != "INSERTED"
    }
    ledger = {table.name: list(tables[table.name]) for table in schema.LEDGER_TABLES}
    max_ids = {name: max(values, default=0) for name, values in stored_ids.items()}
    for parsed, row in results:
        if (
            row["outcome"] == "INSERTED"
            and row["statement_id"] not in failed_statements
        ):
            row["new_id"] = max_ids[parsed.table.name] = max_ids[parsed.table.name] + 1
            generated_fields = {
                parsed.table.id: row["new_id"],
                "created_at": NOW,
                "last_updated": NOW,
            }
            ledger[parsed.table.name].append(
                {**parsed.values, **generated_fields, "line_id": row["line_id"]}
            )
    return [row for _, row in results], ledger
