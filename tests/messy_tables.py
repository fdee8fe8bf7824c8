"""Generate small raw tables with frequent edge cases. All values, including the malformed ones, are synthetic."""

import json
import random
from datetime import date, datetime, time, timedelta

from stallbook.plans import deliveries, lines
from stallbook.plans.costs import COST_ITEMS
from stallbook.plans.settlement import AMOUNT_COLUMNS, EVENT_COLUMNS
from stallbook.plans.stock import STOCK_TYPES

FIRST_DAY, DAYS = date(2025, 2, 3), 529
LISTED_SKUS = """TS-M-NV-001 TS-L-NV-001 TS-S-NV-001 ts-m-nv-1 Ts-L-Nv-01 TS-M-RD-001 TS-XL-RD-001 TS-XL-ZZ-002
    CAP-NV-003 CAP-RD-003 CAP-M-RD-003 TS-XXL-NV-001 ZZ-M-NV-001 BAG-NV-004""".split()
SKUS = [*LISTED_SKUS, "NEVER-LISTED", "", None]
UNSOLD_SKU = "BAG-NV-004"
WAREHOUSES = {1: "North", 2: "South", 3: "Returns", 4: "Unrated", 5: "South"}
STATUSES = [
    *lines.HANDED_OVER_STATUSES * 3,
    *[lines.UNREDEEMED_STATUS] * 3,
    *lines.IN_FLIGHT_STATUSES,
    *lines.NEVER_SHIPPED_STATUSES,
    "LOST",
    None,
]
ORDERS = range(1, 601)


def generate_tables(seed):
    generator = _MessyDataGenerator(seed)
    codes = [
        ("TS", "type", True),
        ("CAP", "type", False),
        ("BAG", "type", None),
        ("NV", "colour", None),
    ]
    return {
        "orders_stats": generator.history("orders_stats", ORDERS, generator.order),
        "business_orders": generator.history(
            "business_orders", range(30, 640), generator.delivery
        ),
        "goods_realization": generator.history(
            "goods_realization", generator.settlement_keys(), generator.settlement
        ),
        "stock_reports": generator.stock_reports(),
        "goods_turnover": generator.turnover(),
        "offer_mappings": generator.history(
            "offer_mappings", generator.listing_keys(), generator.card
        ),
        "cogs_by_sku": generator.history("cogs", SKUS * 12, generator.cost),
        "warehouses": generator.history("warehouses", WAREHOUSES, generator.warehouse),
        "warehouse_attributes": [
            {
                "warehouse_id": key,
                "cluster_name": "Centre",
                "warehouse_role": role,
                "sort_order": key,
            }
            for key, role in {
                1: "fulfillment",
                2: "oversized",
                3: "returns",
                9: "returns",
            }.items()
        ],
        "product_codes": [
            {
                "code": code,
                "kind": kind,
                "code_name": code.title(),
                "has_sizes": has_sizes,
                "sort_order": 1,
            }
            for code, kind, has_sizes in codes
        ],
        "product_models": [
            {
                "model_code": code,
                "model_name": name,
                "launch_date": launch_date,
                "lifecycle_status": status,
            }
            for code, name, launch_date, status in [
                ("TS-001", "One", date(2025, 6, 1), "core"),
                ("CAP-003", "Three", None, "limited"),
            ]
        ],
    }


class _MessyDataGenerator(random.Random):
    def history(self, source, keys, make_row):
        """Generate one to three versions of each key, including tied load timestamps and exact duplicates."""
        loads = [
            (datetime(2026, 1, 5), "c"),
            (datetime(2026, 4, 2), "a"),
            (datetime(2026, 4, 2), "b"),
        ]
        loads += (
            []
            if source == "cogs"
            else [(datetime(2026, 7, 14, 11, 59, 59, 500_000), "0")]
        )
        rows = [
            make_row(key)
            | {"_loaded_at": loaded_at, "_source_file": f"{source}/{load_id}/part"}
            for key in keys
            for loaded_at, load_id in self.sample(loads, self.randint(1, 3))
        ]
        return rows + self.sample(rows, len(rows) // 10)

    def spoilt(self, value, *edge_cases):
        return self.choice([None, *edge_cases]) if self.random() < 0.1 else value

    def document(self, value):
        text = json.dumps(value, ensure_ascii=False)
        return self.spoilt(text, text, text, text[: len(text) // 2], text + " x", "")

    def several(self, factory, counts=(0, 1, 1, 2, 3)):
        return [factory() for _ in range(self.choice(counts))]

    def any_day(self):
        return FIRST_DAY + timedelta(self.randrange(DAYS))

    def day(self):
        return self.spoilt(str(self.any_day()), "2025-02-30", "-")

    def instant(self, day=None):
        time_of_day = f"{self.choice([0, 2, 12, 20, 21, 23]):02}:30:00{self.choice(['', '.5', '.123456'])}"
        return self.spoilt(
            f"{day or self.any_day()}T{time_of_day}{self.choice(['Z', '+03:00', '-05:00'])}",
            "",
            "soon",
        )

    def amount(self):
        return self.spoilt(
            self.randint(1, 300_000) / 100,
            0,
            -12.345,
            0.005,
            12_345_678.9,
            "7.5",
            "n/a",
        )

    def count(self):
        return self.spoilt(self.choice([1, 1, 1, 2, 3]), 0, -1, 2.0, "2", "two")

    def flag(self):
        return self.spoilt("false", "true", "True", "FALSE", "maybe")

    def item(self):
        def make_price():
            price_type = self.choice(
                ["BUYER", "BUYER", "BUYER", "MARKETPLACE", "CASHBACK", "buyer"]
            )
            return {
                "type": price_type,
                "costPerItem": self.amount(),
                "total": self.amount(),
            }

        def make_event():
            status = self.choice(["REJECTED", "REJECTED", "RETURNED", "LOST"])
            stock_type = self.choice(["FIT", "DEFECT", None])
            return {
                "itemStatus": status,
                "itemCount": self.count(),
                "updateDate": self.day(),
                "stockType": stock_type,
            }

        return {
            "shopSku": self.choice(
                [sku for sku in SKUS + LISTED_SKUS[:2] * 4 if sku != UNSOLD_SKU]
            ),
            "marketSku": self.spoilt(880_000_000_001, "text"),
            "offerName": 'Футболка "Один"',
            "count": self.count(),
            "bidFee": self.amount(),
            "warehouse": self.spoilt(
                {"id": self.choice([1, 2, 3, 9]), "name": "Old name"}
            ),
            "prices": self.several(make_price),
            "details": self.spoilt(self.several(make_event, (0, 0, 0, 1, 1, 2))),
        }

    def order(self, key):
        def make_fee():
            fee_types = [*lines.FEE_TYPES.values(), "RETURNED_ORDERS_STORAGE", None]
            return {"type": self.choice(fee_types), "actual": self.amount()}

        def make_payment():
            payout = self.choice([None, {"id": 7, "date": self.day()}])
            key_fields = {
                "id": self.spoilt(str(self.randrange(3000))),
                "type": self.choice(["PAYMENT", "REFUND", "GIFT"]),
            }
            return key_fields | {
                "date": self.day(),
                "total": self.amount(),
                "paymentOrder": payout,
            }

        def make_subsidy():
            subsidy_type = self.choice(["SUBSIDY", "CASHBACK", "DELIVERY", "OTHER"])
            return {
                "operationType": self.choice(["ACCRUAL", "DEDUCTION", None]),
                "type": subsidy_type,
                "amount": self.amount(),
            }

        return {
            "id": key,
            "creationdate": self.day(),
            "statusupdatedate": self.instant(),
            "status": self.choice(STATUSES),
            "paymenttype": self.choice(["PREPAID", "POSTPAID", None]),
            "fake": self.flag(),
            "deliveryregion": self.document(
                {"id": self.spoilt(self.randrange(40)), "name": "Somewhere"}
            ),
            "items": self.document(self.several(self.item, (0, 1, 1, 2, 3, 7))),
            "commissions": self.document(self.several(make_fee, (0, 2, 6))),
            "payments": self.document(self.several(make_payment)),
            "subsidies": self.document(self.several(make_subsidy)),
        }

    def delivery(self, key):
        arrival_date = self.any_day()
        dates = {
            "fromDate": self.day(),
            "toDate": self.day(),
            "realDeliveryDate": self.spoilt(str(arrival_date)),
        }
        substatus_groups = [
            deliveries.NOT_COLLECTED_SUBSTATUSES,
            deliveries.DELIVERY_FAILED_SUBSTATUSES,
            deliveries.NOT_PAID_SUBSTATUSES,
            deliveries.REFUSED_SUBSTATUSES,
        ]
        return {
            "orderid": key,
            "status": self.choice(
                ["CANCELLED", "CANCELLED", "DELIVERED", "PICKUP", None]
            ),
            "substatus": self.choice(
                self.choice(
                    [
                        *substatus_groups,
                        *[(*deliveries.UNINFORMATIVE_SUBSTATUSES, "BRAND_NEW", None)]
                        * 4,
                    ]
                )
            ),
            "cancelrequested": self.flag(),
            "creationdate": self.instant(),
            "updatedate": self.instant(arrival_date + timedelta(self.randint(-1, 10))),
            "delivery": self.document(
                {
                    "type": self.choice(["PICKUP", "PICKUP", "DELIVERY", None]),
                    "dates": dates,
                }
            ),
            "paymenttype": self.choice(["PREPAID", "POSTPAID", None]),
            "fake": self.flag(),
        }

    def settlement_keys(self):
        appendices = [*EVENT_COLUMNS, "delivered", "delivered", "summary"]
        sampled_keys = (
            (
                self.randrange(1, 700),
                f"2026-0{self.randint(1, 6)}",
                self.choice(appendices),
                self.choice(SKUS[:-1]),
            )
            for _ in range(700)
        )
        return dict.fromkeys(sampled_keys)

    def settlement(self, key):
        count_columns, date_columns = zip(*EVENT_COLUMNS.values())
        return {
            **dict(
                zip(("partner_order_id", "report_month", "appendix", "shop_sku"), key)
            ),
            "warehouse_sku": self.choice(
                [key[3], "LOT-1", "LOT-2", LISTED_SKUS[0], None]
            ),
            **{
                name: self.spoilt(f"{self.any_day():%d.%m.%Y}", "31.02.2026", "-")
                for name in ("order_date", *date_columns)
            },
            **{name: self.spoilt("1.0", "2.5", "-") for name in count_columns},
            **{
                name: self.spoilt(str(self.amount()), "1,5", " 3 ", "9" * 20)
                for name in AMOUNT_COLUMNS
            },
        }

    def stock_reports(self):
        sku_mappings = [(sku or "BLANK", sku) for sku in SKUS[:-1]] + [
            ("LOT-1", LISTED_SKUS[0]),
            ("LOT-2", LISTED_SKUS[0]),
        ]
        sku_locations = [
            (shop_sku, sku, warehouse, self.choice([0, 0, 100, 380]))
            for shop_sku, sku in sku_mappings
            for warehouse in self.sample(
                ["North", "South", "Returns", "Unrated", "NORTH"], 2
            )
        ]
        rows = []
        for offset in self.sample(range(DAYS - 2), DAYS - 60):
            day = FIRST_DAY + timedelta(offset)
            loaded_at, date_dir = datetime.combine(day, time(23)), self.choice(
                [day] * 50 + ["undated"]
            )
            for load_id in self.choice(["a", "a", "a", "ab"]):
                rows += [
                    {
                        "shop_sku": shop_sku,
                        "article": self.spoilt(sku, sku, sku),
                        "warehouse": warehouse,
                    }
                    | {
                        column: self.spoilt(
                            self.choice("0003"), "4.0", "0.5", "-1", "-"
                        )
                        for column in STOCK_TYPES.values()
                    }
                    | {
                        "_loaded_at": loaded_at,
                        "_source_file": f"stock_reports/{load_id}/{date_dir}/stocks.csv",
                    }
                    for shop_sku, sku, warehouse, start_offset in sku_locations
                    if offset >= start_offset
                    and self.random() < 0.8
                    and (offset % 97 or warehouse == "NORTH")
                ]
        return rows + self.sample(rows, 50)

    def turnover(self):
        return [
            {
                "shop_sku": shop_sku,
                "macroregion_name": cluster,
                "turnover": self.spoilt("12.5", "Нет продаж", "1234567"),
            }
            | {
                column: self.spoilt(self.choice(["0", "1.2345675", "7"]), "-")
                for column in (
                    "amount",
                    "avg_sold_volume",
                    "avg_sold_volume_on_stock",
                    "items_on_stock",
                    "length",
                )
            }
            | {
                "_loaded_at": datetime(2026, 7, 17),
                "_source_file": f"goods_turnover/{load_id}/{day}/turnover.csv",
            }
            for day in ("2026-01-31", "2026-02-27", "2026-02-28", "latest")
            for load_id in "ab"
            for shop_sku in [*LISTED_SKUS, "LOT-1", "LOT-2", "LOT-9"]
            for cluster in self.sample(["Centre", "East"], self.randint(0, 2))
        ]

    def listing_keys(self):
        days = ["2026-01-01", "someday", *(f"2026-07-{day:02}" for day in range(5, 17))]
        return [
            (sku, day)
            for day in days
            for sku in self.sample(LISTED_SKUS, self.choice([6, 11, 12]))
        ] * 2

    def card(self, key):
        price = {
            "value": self.spoilt(990, 1290),
            "discountBase": self.amount(),
            "updatedAt": self.instant(),
        }
        dimensions = {
            field: self.spoilt(10.125, 0.0005)
            for field in ("length", "width", "height", "weight")
        }
        offer = {
            "offerId": key[0],
            "name": self.spoilt("Tee"),
            "archived": self.spoilt(False, True),
            "basicPrice": price,
        }
        return {
            "snapshot_date": key[1],
            "offer": self.document(
                offer
                | {
                    "weightDimensions": dimensions,
                    "barcodes": self.several(lambda: "42"),
                }
            )
            or "{}",
            "mapping": self.document(
                {"marketSku": 1, "marketCategoryName": self.spoilt(key[0][:2], "Other")}
            ),
        }

    def cost(self, sku):
        month = self.randint(1, 12)
        return {
            "sku": sku,
            "valid_from": self.spoilt(f"2025-{month:02}-01", "first"),
            "valid_to": self.spoilt(
                self.choice([None, f"2025-{month:02}-30", "2026-03-31"]), "-"
            ),
            "unit_cost": self.spoilt(self.choice(["70", "123.45675"]), "12,5"),
            **{name: self.choice(["10"] * 60 + [None, "ask"]) for name in COST_ITEMS},
            "cost_basis": self.choice(["batch_actual", "plan_2024", None]),
            "is_estimate": self.choice([self.flag(), "true"]),
            "sku_in_catalogue": self.choice(["true", "false", None]),
        }

    def warehouse(self, key):
        address = {
            "city": "Town",
            "street": "Road",
            "gps": self.spoilt({"latitude": 55.75, "longitude": 0.0004}),
        }
        return {
            "id": key,
            "name": WAREHOUSES[key],
            "address": self.document(address),
            "snapshot_date": self.day() or "-",
        }
