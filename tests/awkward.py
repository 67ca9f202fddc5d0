"""A small random edge-case dataset that preserves only the key constraints of real data.

Timestamps and log indexes have ties, transactions span blocks and days, amounts have up to 36 digits,
IDs have unusual lengths, and strings are adversarial. All data, including corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.rows import (
    address_of,
    utc_ts,
    make_event,
    hash_of,
    liquidity_params,
    swap_params,
)

EDGE_CASE_STRINGS = [
    *(
        "Aggregator",
        "Contract",
        "EOA",
        "Other",
        "all",
        "",
        " ",
        " EOA ",
        "Börse 霧🦑",
        "\\N",
        "#1",
    ),
    *(
        'Desk, "private"',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\slash",
        '\\"',
        '"',
        "null",
        None,
    ),
]

MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html></html>",
    '{"a":1',
    "{}x",
    "{}{}",
    "{'a':1}",
]

_TIMESTAMPS = [
    *("01 23:59:59.999999", "02 00:00:00", "09 11:00:00", "10 11:00:00", "15 23:55:00"),
    *(
        "16 00:00:00",
        "16 02:00:00",
        "22 00:00:00",
        "30 02:00:00",
        "31 02:00:00",
        "31 23:30:00",
    ),
]
_GAP_SECONDS = [0, 0, 0, 0.25, 1, 299, 300, 600, 1800, 1800.000001, 3600, 3601]


class EdgeCaseDataset:
    """Generates edge-case rows for every input table. ``tables()`` returns them keyed by table name."""

    def __init__(self, seed: int, far_positions: bool):
        """If ``far_positions`` is set, some log indexes and ticks are near the 32-bit limits."""
        self._random = random.Random(seed)
        self._far = [-(2**31), 2**20, 2**20 + 1, 2**31 - 1] if far_positions else []
        self._tokens = [address_of(f"token {n}") for n in range(9)] + [b"\xff"]
        self._accounts = [address_of(f"account {n}") for n in range(30)] + [
            b"\x11" * 20,
            b"",
        ]
        self._pairs = {
            hash_of(f"pool {n}"): (
                (self._tokens[0], self._tokens[1 + n % 2])
                if n < 5
                else (self._pick(self._tokens), self._pick(self._tokens))
            )
            for n in range(16)
        }
        self._hashes = [hash_of(f"tx {n}") for n in range(220)] + [b"\x00", b"\xfe\x01"]
        self._swaps = list(
            {(s["tx_hash"], s["log_index"]): s for s in self._draw_swaps()}.values()
        )

    def tables(self) -> dict[str, list[dict]]:
        return {
            "raw_swaps": self._swaps,
            "pool_events": self._events(),
            "pools": self._pools(),
            "tokens": self._token_list(),
            "token_prices": self._prices(),
            "tx_gas": self._gas(),
            "receipts": self._lookups("gasUsed"),
            "txs": self._lookups("gasPrice"),
            "address_labels": self._labels(),
            "account_code": self._code(),
            "labels_csv": self._label_lines(),
            "swaps_json": self._responses(),
            "reorg_logs": self._reorg_logs(),
            "liquidity_changes": self._liquidity_changes(),
            "swap_states": self._swap_states(),
        }

    def _pick(self, choices):
        return self._random.choice(list(choices))

    def _some(self, choices, fraction: float) -> list:
        return [choice for choice in choices if self._random.random() < fraction]

    def _mostly(self, default, *alternatives):
        return default if self._random.random() < 0.85 else self._pick(alternatives)

    def _time(self) -> datetime:
        return utc_ts(self._pick(_TIMESTAMPS)) + timedelta(
            seconds=self._pick(_GAP_SECONDS)
        )

    def _log_index(self) -> int:
        return self._mostly(self._random.randrange(12), -1, 500, *self._far)

    def _spelled(self, value: bytes) -> str:
        return self._pick(["0x", "0x", "\\x", ""]) + self._pick(
            [value.hex(), value.hex().upper()]
        )

    def _draw_swaps(self):
        for _ in range(700):
            pool = self._pick(list(self._pairs)[: self._pick([2, 16])])
            token0, token1 = self._mostly(self._pairs[pool], *self._pairs.values())
            sign = self._pick([1, -1])
            block_time = self._time()
            yield {
                "block_time": block_time,
                "block_number": 1_000_000 + self._random.randrange(6),
                "tx_hash": self._pick(self._hashes),
                "log_index": self._log_index(),
                "pool_address": pool,
                "token0": token0,
                "token1": token1,
                "amount0": sign
                * self._mostly(self._pick([989, 990, 1000]), 0, 1, 10**35 + 7),
                "amount1": -sign
                * self._mostly(self._pick([1999, 2003, 2711]), 0, -5, 10**35 + 1),
                "sender": self._pick(self._accounts[: self._pick([2, 32])]),
                "origin": self._mostly(
                    self._pick(self._accounts[:4]), None, None, *self._accounts
                ),
                "created_at": self._mostly(
                    block_time + timedelta(days=self._pick([0, 1, 9])),
                    None,
                    utc_ts("01 00"),
                ),
            }

    def _events(self) -> list[dict]:
        logs = [self._swap_event(swap) for swap in self._some(self._swaps, 0.95)]
        logs += [
            self._other_event("Initialize", self._launch_params(), n) for n in range(50)
        ]
        logs += [
            self._other_event("ModifyLiquidity", self._change_params(), n)
            for n in range(400)
        ]
        logs = list({(log["tx_hash"], log["log_index"]): log for log in logs}.values())
        invalid_overrides = [
            {"chain_id": 1},
            {"contract": b"\xa2" * 20},
            {"block_number": 999_999},
        ]
        invalid_overrides += [{"event_name": "swap"}, {"pool_address": None}]
        invalid_overrides += [{"params": text} for text in MALFORMED_JSON]
        logs = [log | self._mostly({}, *invalid_overrides) for log in logs]
        return logs + self._some(logs, 0.2) + [logs[0]] * 50

    def _swap_event(self, swap: dict) -> dict:
        sender = self._spelled(swap["sender"])
        overrides = [
            {"amount0": text}
            for text in ("", " 1", "1.0", "1e3", "+1", "9" * 39, "1\n", "٣")
        ]
        overrides += [{"amount1": value} for value in (None, "007", "-0", 12, "1")]
        overrides += [
            {"sender": text} for text in (None, sender + "\n", "0X" + "a" * 40, "0x12")
        ]
        overrides += [{"tick": value} for value in (None, "5", 5.5, 2**31)]
        params = swap_params(swap["amount0"], swap["amount1"], sender=sender)
        params |= {"tick": self._random.randrange(-90, 90)} | self._mostly(
            {}, *overrides
        )
        return make_event(
            "Swap", "", params, **swap | self._mostly({}, {}, {"origin": None})
        )

    def _other_event(self, event_name: str, params: dict, index: int) -> dict:
        pools = list(self._pairs)[: 2 if event_name == "ModifyLiquidity" else None]
        return make_event(event_name, f"{event_name} {index // 2}", params) | {
            "block_time": self._time(),
            "block_number": 1_000_000 + self._random.randrange(6),
            "log_index": self._log_index(),
            "pool_address": self._pick(pools),
        }

    def _launch_params(self) -> dict:
        token0, token1 = (
            "0x" + self._pick(self._tokens).hex().upper() for _ in range(2)
        )
        fee = self._mostly(self._pick([0, 1, 30]), None, -1, "5", 2.5, 2**31)
        hooks = self._pick([{}, {"hooks": None}, {"hooks": "0x01"}, {"hooks": False}])
        return {"token0": token0, "token1": token1, "feeBps": fee, **hooks}

    def _change_params(self) -> dict:
        lower = self._mostly(self._pick([-60, 0]), 60, "0", 0.5, -77, *self._far)
        upper = self._mostly(60, 0, 13, None, *self._far)
        delta = self._pick([1, -1]) * self._mostly(5, 0, 10**35 + 3)
        return liquidity_params(
            self._pick("ab"), lower, upper, self._mostly(delta, "1.5", delta)
        )

    def _pools(self) -> list[dict]:
        registered_pools = [
            *list(self._pairs.items())[:12],
            (hash_of("idle pool"), self._tokens[:2]),
        ]
        return [
            {
                "pool_address": pool,
                "token0": token0,
                "token1": token1,
                "fee_bps": self._pick([0, 5, 5, 30, 30, None, -1]),
                "hooks": self._pick([b"", address_of("hook")]) if index % 2 else None,
                "is_target": index < 5 or index == 12,
            }
            for index, (pool, (token0, token1)) in enumerate(registered_pools)
        ]

    def _token_list(self) -> list[dict]:
        return [
            {
                "address": token,
                "symbol": self._pick(EDGE_CASE_STRINGS),
                "name": self._pick(EDGE_CASE_STRINGS),
                "decimals": None if index == 3 else self._pick([0, 6, 18]),
                "base_price_usd": self._pick(
                    [None, "0", "0.00000001", "3.5", "9999999999.9"]
                ),
            }
            for index, token in enumerate(self._tokens[:8])
        ]

    def _prices(self) -> list[dict]:
        days = [utc_ts("01 00").date() + timedelta(days=n) for n in range(-2, 33)]
        return [
            {
                "price_date": day,
                "token_address": token,
                "price_usd": self._mostly(
                    Decimal(self._random.randrange(1, 10**9)) / 10**8, 0, None, -1
                ),
            }
            for token in [*self._tokens[:2], self._tokens[3], self._tokens[8]]
            for day in self._some(days, 0.7)
        ]

    def _gas(self) -> list[dict]:
        return [
            {
                "tx_hash": tx_hash,
                "gas_used": self._mostly(
                    self._random.randrange(10**5, 10**6), 0, 2**62
                ),
                "gas_price": self._pick([None, 7, 2**63 - 1]),
                "created_at": self._mostly(self._time(), None),
            }
            for tx_hash in [*self._some(self._hashes, 0.5), hash_of("no swap")]
        ]

    def _lookups(self, field: str) -> list[dict]:
        def make_body() -> str | None:
            value = self._mostly(
                self._random.randrange(3), None, "5", 5.0, 2**63, -(2**63), [1]
            )
            extra = self._mostly(
                {}, {"error": None}, {"error": {"code": 1}}, {"error": False}
            )
            text = json.dumps({field: value, **extra, "logs": [{field: 9}]})
            return self._mostly(
                text, text[:-1], text + "}", f"[{text}]", "{}", *MALFORMED_JSON
            )

        return [
            {
                "tx_hash": self._pick(self._hashes),
                "body": make_body(),
                "fetched_at": utc_ts(f"2{n % 3} 00"),
            }
            for n in range(600)
        ]

    def _labels(self) -> list[dict]:
        return [
            {
                "address": address,
                "label": self._pick([None, None, "", self._pick(EDGE_CASE_STRINGS)]),
                "flow_source": EDGE_CASE_STRINGS[index % len(EDGE_CASE_STRINGS)],
                "is_contract": self._pick([True, False, False, None]),
                "created_at": self._pick([None, self._time()]),
                "updated_at": self._pick([None, self._time()]),
            }
            for index, address in enumerate(
                [*self._some(self._accounts, 0.7), address_of("idle")]
            )
        ]

    def _code(self) -> list[dict]:
        bytecodes = [
            None,
            b"",
            b"\x01\x02",
            b"\x01\x02\x03",
            b"\xf1\x02\x03",
            b"\x60" * 500,
        ]
        return [
            {
                "address": self._pick(self._accounts),
                "code": self._pick(bytecodes),
                "fetched_at": utc_ts(f"2{n % 2} 00"),
            }
            for n in range(90)
        ]

    def _label_lines(self) -> list[dict]:
        def format_csv_field(text: str | None) -> str:
            text = text or ""
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if set(text) & set(',"\r\n') else self._mostly(text, quoted)

        def make_line() -> str:
            address = self._mostly(
                self._spelled(self._pick(self._accounts)), " 0x" + "a" * 40, ""
            )
            label = self._mostly(self._pick(EDGE_CASE_STRINGS), "🦑" * 255, "x" * 256)
            flow_source = self._mostly(
                self._pick(EDGE_CASE_STRINGS), "é" * 100, "x" * 101
            )
            is_contract = self._mostly(self._pick(["TRUE", "false", ""]), "t", " true")
            text = ",".join(
                map(format_csv_field, [address, label, flow_source, is_contract])
            )
            header = "address,label,flow_source,is_contract"
            return self._mostly(
                text, "", " ", header, header.upper(), text + ",", f'{address},,,"true'
            )

        return [
            {"line_id": n * self._pick([1, 10**7 + 1]), "line": make_line()}
            for n in range(1, 150)
        ]

    def _responses(self) -> list[dict]:
        def make_item(swap: dict) -> object:
            id_columns = ("tx_hash", "pool_address", "token0", "token1", "sender")
            fields = {name: self._spelled(swap[name]) for name in id_columns}
            fields |= {
                name: str(swap[name]) for name in ("block_time", "amount0", "amount1")
            }
            fields["log_index"] = swap["log_index"]
            fields |= self._mostly(
                {},
                {"extra": [1]},
                {"amount0": 12},
                {"block_time": self._pick(EDGE_CASE_STRINGS)},
            )
            fields.pop(self._mostly("", *fields), None)
            return self._mostly(fields, fields, fields, fields, None, {}, 5, [1])

        def make_body() -> str | None:
            payload = {
                "data": {
                    "swaps": [make_item(swap) for swap in self._some(self._swaps, 0.02)]
                }
            }
            variants = [
                payload | {"errors": errors}
                for errors in (None, [], [{"message": "slow"}])
            ]
            variants += [
                {"data": None},
                {"data": {"swaps": {}}},
                {"data": {"swaps": []}},
            ]
            text = json.dumps(
                self._mostly(payload, payload | {"note": "errors"}, *variants)
            )
            return self._mostly(text, text[:-2], *MALFORMED_JSON)

        return [
            {"response_id": 3 * n, "body": make_body(), "fetched_at": self._time()}
            for n in range(120)
        ]

    def _reorg_logs(self) -> list[dict]:
        def make_log(swap: dict) -> dict:
            block_number = 1_000_003 + self._random.randrange(7)
            block = {
                "block_number": block_number,
                "block_hash": self._pick([b"a", b"b"]),
            }
            reorg_overrides = self._mostly(
                {}, {"block_time": self._time()}, {"amount0": 5}, {"log_index": 77}
            )
            return (
                swap
                | block
                | reorg_overrides
                | {"removed": self._random.random() < 0.4}
            )

        logs = [make_log(self._pick(self._swaps[:200])) for _ in range(300)]
        return [
            log | {"delivery_id": 1000 - 3 * index} for index, log in enumerate(logs)
        ]

    def _tick(self) -> int:
        return self._mostly(
            self._pick([-61, -60, -1, 0, 12, 13, 60]), 887_272, -887_272, *self._far
        )

    def _liquidity_changes(self) -> list[dict]:
        changes = [
            swap
            | {
                "provider": self._pick(self._accounts[:3]),
                "tick_lower": self._mostly(self._pick([-60, 0]), self._tick()),
                "tick_upper": self._mostly(self._pick([13, 60]), self._tick()),
                "liquidity_delta": self._pick([1, 1, 1, -1])
                * self._mostly(5, 0, 10**35 + 3),
                "tick": self._tick(),
            }
            for swap in self._some(self._swaps, 0.3)
        ]
        return changes + self._some(changes, 0.2)

    def _swap_states(self) -> list[dict]:
        return [
            swap
            | {
                "tick": self._tick(),
                "fee_ppm": self._mostly(3000, 0, None),
                "active_liquidity": self._pick([None, 0, 5, 20, 10**37]),
            }
            for swap in self._some(self._swaps, 0.9)
        ]
