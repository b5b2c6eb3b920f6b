"""Pure-Python reference model of the catalog's CDC rules, used as an oracle for Spark tests."""

import csv
import io
import json
import re
from collections import Counter, namedtuple
from decimal import ROUND_HALF_UP, Decimal

Event = namedtuple(
    "Event", "event_id batch_id product_id op lsn seq name price arrival"
)
Replayed = namedtuple("Replayed", "state ledger receipts")

BASE_HEADER = ["product_id", "name", "price", "base_lsn"]
EVENT_HEADER = "event_id batch_id product_id op source_lsn event_seq name price".split()
CONTRACT_LISTS = (
    "exact_input_files base_headers event_headers batch_order position_order".split()
)


def number(text, bits):
    if text and text.isascii() and text.isdigit() and int(text) < 2 ** (bits - 1):
        return int(text)
    return None


def price(text):
    pattern = r" *([+-]?(?:\d+\.?\d*|\.\d+))(?:[eE]([+-]?\d+))? *"
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None
    exponent = max(-1000, min(int(match[2] or 0), 1000))
    value = Decimal(f"{match[1]}e{exponent}")
    if not Decimal("-0.005") < value < Decimal("99999999.995"):
        return None
    return abs(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def position(event):
    return event.lsn, event.seq, event.event_id


def seed_state(baseline):
    """Build the initial state from the valid raw baseline rows."""
    key_counts = Counter(row[0] for row in baseline)
    parsed_rows = (
        (key, name, price(amount), number(lsn, 64))
        for key, name, amount, lsn in baseline
    )
    return [
        (key, name, amount, False, lsn, 0, f"BASE-{key}")
        for key, name, amount, lsn in parsed_rows
        if key
        and name
        and amount is not None
        and lsn is not None
        and key_counts[key] == 1
    ]


def valid_deliveries(log, batch_order):
    """Parse the valid raw log rows into events, in arrival order."""
    deliveries = []
    for (
        arrival,
        event_id,
        batch_id,
        product_id,
        op,
        lsn,
        seq,
        name,
        raw_price,
    ) in sorted(log):
        parsed_fields = number(lsn, 64), number(seq, 32), name or None, price(raw_price)
        event = Event(event_id, batch_id, product_id, op, *parsed_fields, arrival)
        is_delete = op == "D" and not name and not raw_price
        is_upsert = op in ("I", "U") and name and event.price is not None
        is_orderable = (
            batch_id and batch_id in batch_order and None not in position(event)
        )
        if event_id and product_id and is_orderable and (is_delete or is_upsert):
            deliveries.append(event)
    return deliveries


def deduplicate_deliveries(deliveries):
    events_by_id = {}
    for event in deliveries:
        events_by_id.setdefault(event.event_id, event)
    return list(events_by_id.values())


def replay(seed, events, batch_order):
    """Apply the batches sequentially to an in-memory state."""
    state = {row[0]: row for row in seed}
    ledger = []
    receipts = []
    for batch_id in batch_order:
        batch = sorted(
            (event for event in events if event.batch_id == batch_id), key=position
        )
        latest_by_key = {event.product_id: event for event in batch}
        prior_state, decision_counts = dict(state), Counter()
        for event in batch:
            key = event.product_id
            latest = latest_by_key[event.product_id]
            prior_position = prior_state[key][4:] if key in prior_state else None
            if event is not latest:
                decision = "SUPERSEDED_IN_BATCH"
            elif prior_position and position(event) <= prior_position:
                decision = "STALE"
            else:
                decision = "APPLY"
                values = (
                    (None, None, True)
                    if event.op == "D"
                    else (event.name, event.price, False)
                )
                state[key] = (key, *values, *position(event))
            decision_counts[decision] += 1
            prior_fields = prior_position or (None, None, None)
            ledger.append(
                (
                    event.event_id,
                    batch_id,
                    key,
                    decision,
                    latest.event_id,
                    *prior_fields,
                )
            )
        deleted = sum(row[3] for row in state.values())
        counts = (
            decision_counts[name] for name in ("APPLY", "STALE", "SUPERSEDED_IN_BATCH")
        )
        receipts.append(
            (batch_id, len(batch), *counts, len(state), len(state) - deleted, deleted)
        )
    return Replayed(list(state.values()), ledger, receipts)


def replay_streaming(seed, events, batch_order):
    """Replay events one at a time, buffering the open batch and handling late events on arrival."""
    state, ledger, receipts, seen = seed, [], {}, []

    def process_batch(batch_id, events_to_record, is_late):
        nonlocal state
        state, decisions, (receipt,) = replay(state, seen, [batch_id])
        event_ids = {event.event_id for event in events_to_record}
        ledger.extend((*row, is_late) for row in decisions if row[0] in event_ids)
        counts = Counter(row[3] for row in ledger if row[1] == batch_id)
        decision_counts = (
            counts[name] for name in ("APPLY", "STALE", "SUPERSEDED_IN_BATCH")
        )
        receipts[batch_id] = (batch_id, counts.total(), *decision_counts, *receipt[5:])

    for event in events:
        for batch_id in batch_order[len(receipts) : batch_order.index(event.batch_id)]:
            process_batch(batch_id, seen, is_late=False)
        seen.append(event)
        if event.batch_id in receipts:
            process_batch(event.batch_id, [event], is_late=True)
    for batch_id in batch_order[len(receipts) :]:
        process_batch(batch_id, seen, is_late=False)
    return Replayed(state, ledger, list(receipts.values()))


def late_events(events):
    """Return each out-of-order event with its product's high-water mark at arrival."""
    high_water_marks, out_of_order = {}, []
    for event in events:
        mark = high_water_marks[event.product_id] = max(
            high_water_marks.get(event.product_id, ()), position(event)
        )
        if mark > position(event):
            out_of_order.append((event, mark))
    return out_of_order


def parse_csv(content, columns):
    """Return the header, the rows projected to `columns`, and whether all have enough fields."""
    lines = io.StringIO(content.decode("utf-8-sig"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [None]
    rows = [tuple(map(dict(zip(header, record)).get, columns)) for record in records]
    return header, rows, all(len(record) >= len(header) for record in records)


def parse_contract(content):
    """Parse a contract into a dictionary, or return None if it is invalid."""
    try:
        contract = json.loads(content.decode())
        list_fields = [contract[name] for name in CONTRACT_LISTS]
        values = [
            contract["contract_id"],
            *(value for field in list_fields for value in field),
        ]
    except (ValueError, KeyError, TypeError):
        return None
    if set(map(type, list_fields)) == {list} and set(map(type, values)) == {str}:
        return {**contract, "batch_order": list(dict.fromkeys(contract["batch_order"]))}
    return None


class InputFolder:
    """An input folder parsed from a mapping of file paths to bytes."""

    def __init__(self, files):
        self.files = files
        self.contract = parse_contract(files.get("cdc_contract.json", b""))
        parsed_baseline = parse_csv(files.get("base_catalog.csv", b""), BASE_HEADER)
        parsed_events = parse_csv(files.get("cdc_events.csv", b""), EVENT_HEADER)
        self.base_header, self.baseline, self.baseline_is_whole = parsed_baseline
        self.event_header, records, self.log_is_whole = parsed_events
        self.seed = seed_state(self.baseline)
        self.log = [(arrival, *record) for arrival, record in enumerate(records, 1)]

    def broken_rules(self):
        contract = self.contract

        def is_invalid_header(header, contract_key, required_columns):
            return header != contract[contract_key] or not set(required_columns) <= set(
                header
            )

        checks = {
            "BASE_HEADERS": is_invalid_header(
                self.base_header, "base_headers", BASE_HEADER
            ),
            "EVENT_HEADERS": is_invalid_header(
                self.event_header, "event_headers", EVENT_HEADER
            ),
            "BASE_EMPTY": "base_catalog.csv" in self.files and not self.baseline,
            "EVENTS_EMPTY": "cdc_events.csv" in self.files and not self.log,
            "UNDECLARED_BATCH": {row[2] for row in self.log}
            - ({*contract["batch_order"]} - {""}),
            "POSITION_ORDER": contract["position_order"]
            != ["source_lsn", "event_seq", "event_id"],
        }
        return {rule for rule, failed in checks.items() if failed}

    def deliveries(self):
        return valid_deliveries(self.log, self.contract["batch_order"])

    def verdict(self):
        if self.contract is None:
            return "CONTRACT"
        violations = self.broken_rules()
        product_ids = {row[0] or "" for row in self.baseline}
        checks = {
            "FILE_SET": Counter(list(self.files))
            != Counter(self.contract["exact_input_files"]),
            "HEADERS": violations & {"BASE_HEADERS", "EVENT_HEADERS"},
            "BASE_KEYS": "BASE_EMPTY" in violations
            or len(product_ids) < len(self.baseline),
            "BATCHES": violations & {"EVENTS_EMPTY", "UNDECLARED_BATCH"},
            "POSITION_ORDER": "POSITION_ORDER" in violations,
            "BASE_FIELDS": not self.baseline_is_whole
            or len(self.seed) < len(self.baseline),
            "EVENT_FIELDS": not self.log_is_whole
            or len(self.deliveries()) < len(self.log),
        }
        return next((name for name, failed in checks.items() if failed), "ACCEPTED")

    def replayed(self):
        events = deduplicate_deliveries(self.deliveries())
        return replay(self.seed, events, self.contract["batch_order"])
