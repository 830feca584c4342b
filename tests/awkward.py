"""Generate a small random ledger of edge cases within the limits of the declared types.

All data is synthetic, including the deliberately malformed payloads. Values are drawn from short
lists, so that ties, key collisions and exact settlements are common. The data is also skewed: one
student, one due, one receipt and one phone number each account for about a third of their rows.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from bursar import schema
from tests.tables import make_application, due, fee, line, payment, scheme, student

_AMOUNTS = ["0.01", "0.50", "1.50", "100", "250.25", "500", "1000", "12000"]
_EXTREMES = ["99999999.99", "-99999999.99", "60000000", "-60000000"]
_TEXTS = [
    "",
    "NULL",
    " padded ",
    'quote " and \\',
    "line\nbreak\r",
    "a,b",
    "طالب علم",
    "🎓" * 25,
]
_STUDENTS, _FEES, _SCHEMES = 60, 12, 6


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    return {
        "students": [factory.student(n) for n in range(1, _STUDENTS + 1)],
        "fee_structure": [factory.fee(n) for n in range(1, _FEES + 1)],
        "scholarships": [factory.scheme(n) for n in range(1, _SCHEMES + 1)],
        "dues": [due(1, total_fee=9000), *(factory.due(n) for n in range(2, 250))],
        "payments": [factory.payment(n**5) for n in range(1, 500)],
        "scholarship_applications": factory.applications(150),
        "payment_requests": factory.feed(700, factory.payment_request),
        "award_requests": factory.feed(200, factory.named_rows),
        "statement_requests": factory.feed(30, factory.named_rows),
        "delete_requests": factory.feed(40, factory.named_rows),
        "due_updates": factory.feed(700, factory.edit),
        "load_lines": [factory.line(3 * n) for n in range(1, 600)],
    }


class _RowFactory(Random):
    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def mostly(self, hot_value, other_value):
        return hot_value if self.random() < 0.35 else other_value

    def student_id(self) -> int:
        return self.mostly(1, self.randint(2, _STUDENTS + 3))

    def day(self) -> date:
        return date(2025, 4, 15) - timedelta(
            self.choice([-5, 0, 1, 2, 5, 30, 31, 91, 260, 400, 401])
        )

    def student(self, n: int) -> dict:
        return student(
            n,
            full_name=self.choice(_TEXTS),
            email=f"{self.choice('Pp')}erson{self.randint(1, 70)}+{n}@example.edu",
            phone=self.mostly(
                "555-0100000",
                self.choice([None, "0000000", "123", f"555 01{n // 2:02}"]),
            ),
            program=self.choice(schema.PROGRAMS),
            department=self.choice(schema.DEPARTMENTS),
            semester=self.choice([1, 1, 2, 8]),
            gpa=self.maybe(
                self.choice(
                    ["0", "2.79", "2.8", "3.2", "3.2", "3.49", "3.5", "3.8", "4"]
                )
            ),
            status=self.maybe(self.choice(["Active", "Active", "Dropped"])),
        )

    def fee(self, n: int) -> dict:
        return fee(
            n,
            program=schema.PROGRAMS[n % 4],
            semester=1 + (n - 1) // 4,
            lab_fee=self.maybe(0),
            total_fee=self.maybe(1000),
            academic_year=self.choice(["2024-25", "2025-26", "2025-26"]),
        )

    def scheme(self, n: int) -> dict:
        return scheme(
            n,
            scholarship_name=self.choice(["Fund", "Trust"]),
            scholarship_type=self.choice(schema.AWARD_TYPES),
            coverage_percent=self.choice(["1", "33.33", "50", "50", "100"]),
            min_gpa_required=self.maybe(self.choice(["0", "2.8", "3.5"]), 0.7),
            is_active=self.choice([True, True, True, False, None]),
        )

    def due(self, n: int) -> dict:
        return due(
            n,
            student_id=self.mostly(1, self.randint(10, _STUDENTS + 3)),
            fee_id=self.randint(2, _FEES + 1),
            total_fee=self.choice(
                ["0", "1000", "1000", "2500.50", "12000", "24001.50"]
            ),
            amount_paid=self.maybe(self.choice(["0", "0", "0", "500", "1000", "-1"])),
            due_date=self.day(),
            late_fine=self.maybe(self.choice(["0", "0", "50.50", "9000"])),
            status=self.maybe(self.choice(schema.DUE_STATUSES)),
            last_updated=self.maybe(datetime(2025, 3, 30, 2, 30, 0, 123456)),
        )

    def payment(self, n: int) -> dict:
        payment_date = self.day()
        hot_values = {"student_id": 1, "fee_id": 2, "amount_paid": "100"}
        random_values = {
            "student_id": self.randint(2, 40),
            "fee_id": self.randint(1, _FEES + 1),
            "amount_paid": self.choice(_AMOUNTS),
        }
        return payment(
            n,
            **self.mostly(
                hot_values,
                self.maybe(random_values, 0.97) or {"student_id": _STUDENTS + 1},
            ),
            payment_date=payment_date,
            payment_method=self.choice(schema.PAYMENT_METHODS),
            remarks=self.maybe(self.choice(_TEXTS)),
            created_at=self.maybe(
                datetime(*payment_date.timetuple()[:3])
                + timedelta(hours=self.randint(0, 30))
            ),
        )

    def applications(self, count: int) -> list[dict]:
        pairs = {
            (self.student_id(), self.randint(2, _SCHEMES + 1)) for _ in range(2 * count)
        }
        return [
            make_application(
                2 * n,
                student_id=student_id,
                scholarship_id=scholarship_id,
                status=self.maybe(
                    self.choice(["Pending", *schema.APPLICATION_STATUSES, "Approved"])
                ),
                awarded_amount=self.maybe(self.choice(["0", "-5", *_AMOUNTS])),
                remarks=self.maybe(self.choice(_TEXTS)),
            )
            for n, (student_id, scholarship_id) in enumerate(sorted(pairs), 1)
        ]

    def feed(self, count: int, make_columns) -> list[dict]:
        """Generate requests with tied and out-of-order timestamps, including duplicate deliveries."""
        rows = []
        for n in range(1, count + 1):
            requested_at = datetime(2025, 4, 1) + timedelta(
                minutes=15 * self.randint(0, 150),
                microseconds=self.choice([0, 0, 0, 1]),
            )
            rows.append(
                {
                    "request_id": n,
                    "update_id": n,
                    "requested_at": requested_at,
                    **make_columns(),
                }
            )
        rows += self.choices(rows, k=count // 10)
        self.shuffle(rows)
        return rows

    def named_rows(self) -> dict:
        return {
            "student_id": self.maybe(self.student_id()),
            "fee_id": self.maybe(self.randint(1, _FEES + 1)),
            "scholarship_id": self.maybe(self.randint(1, _SCHEMES + 1)),
        }

    def receipt(self) -> str | None:
        prefix = self.choice(
            [
                "RE-",
                "RE-",
                "re-",
                "RÉ-",
                "Re\N{COMBINING ACUTE ACCENT}-",
                " RE-",
                "OLD-",
            ]
        )
        return self.maybe(
            self.choice([f"{prefix}{self.randint(1, 60)}"] * 20 + ["R" * 31]), 0.97
        )

    def payment_request(self) -> dict:
        return {
            **self.mostly({"student_id": 1, "fee_id": 1}, self.named_rows()),
            "amount": self.maybe(self.choice(["0", "-5", *_AMOUNTS * 3]), 0.97),
            "payment_method": self.choice(
                [None, " Cash", "chéque", *schema.PAYMENT_METHODS * 4]
            ),
            "receipt_no": self.mostly("RE-HOT", self.receipt()),
        }

    def edit(self) -> dict:
        statuses = ["OVERDUE", "overdué", " Paid", "", *schema.DUE_STATUSES * 3]
        return {
            "due_id": self.maybe(self.mostly(7, self.randint(2, 260)), 0.97),
            "new_total_fee": self.maybe(self.choice(_AMOUNTS + _EXTREMES), 0.25),
            "new_amount_paid": self.maybe(self.choice(_AMOUNTS + _EXTREMES), 0.25),
            "new_due_date": self.maybe(self.day(), 0.3),
            "new_late_fine": self.maybe(self.choice(["-900", "0", "100", "9000"]), 0.2),
            "new_status": self.maybe(self.choice(statuses), 0.7),
        }

    def line(self, n: int) -> dict:
        table = self.choice([schema.STUDENTS, *schema.LEDGER_TABLES])
        json_members = [
            f"{json.dumps(field.name)}{self.choice([':', ' : '])}{self.member(field)}"
            for field in table.fields
            if self.random() < (0.98 if field.required else 0.5)
        ]
        payload = "{" + ",".join(json_members) + "}"
        malformed = [
            None,
            "",
            "null",
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            f"{payload},{payload}",
        ]
        return line(
            n,
            self.choice([table.name] * 30 + [table.name.upper(), None]),
            payload if self.random() < 0.92 else self.choice(malformed),
            statement_id=self.mostly(1, n // 6),
        )

    def member(self, field: schema.Field) -> str:
        """Return a JSON-encoded value for the field, occasionally an invalid one."""
        if self.random() < 0.04:
            invalid = [
                '""',
                '" 1"',
                '"+1"',
                "1e1",
                '"1."',
                '"1\\n"',
                '"2025-02-30"',
                '"٣"',
                "true",
                "[1]",
            ]
            return self.choice(
                ["null", "null", "-1", "0", "9" * 25, json.dumps("é" * 301), *invalid]
            )
        if field.choices:
            choice = self.choice(field.choices)
            return json.dumps(
                self.choice([choice, choice.upper(), choice.replace("a", "à")])
            )
        if field.type == "string":
            return json.dumps(
                self.choice([f"R-{self.randint(50, 90)}", self.receipt() or "a: 1.50"])
            )
        if field.type.startswith("decimal"):
            large_amounts = (
                ["12345678.90", "99999999.994", "-99999999.99"]
                if field.type == schema.MONEY
                else []
            )
            literal = self.choice(
                ["1", "2.345", "3.5", "4.004", "4.005", "0.004", *large_amounts]
            )
        elif field.type == "date":
            return json.dumps(self.day().isoformat())
        elif field.type == "boolean":
            literal = self.choice(["true", "false"])
        else:
            literal = str(2024 if field.type == "smallint" else self.randint(1, 8))
        return self.choice([literal, f'"{literal}"'])
