"""Check job output against hand-computed results for a small catalog and three small runs.

All invalid and corrupt inputs are synthetic test data.
"""

import csv
from decimal import Decimal
from hashlib import sha256

import pytest

from changefold.cli import get_builtin_jobs
from tests import odd_data, sample

BASELINE = sample.BASELINE + "P900,Vase,1,1\nP900,,-1,1\n"
# Arrivals 18 to 20: a redelivery with a different price, and two invalid rows.
LOG = (
    sample.LOG
    + "E14,B3,P800,I,150,0,Sample,9\nE20,b2,P100,U,1,0,Kettle,1\nE01,B1,,X,1,0,,\n"
)
MIRROR = [
    ("P100", "Kettle", 12, False, 110, 1, "E02"),
    ("P200", None, None, True, 120, 0, "E03"),
    ("P300", "Mug", 6, False, 100, 0, "BASE-P300"),
    ("P400", "Desk", 81, False, 200, 0, "E99"),
    ("P500", "Chair", 40, False, 100, 0, "BASE-P500"),
    ("P700", "Rug", 30, False, 125, 0, "E11"),
    ("P800", "Sample", 0, False, 150, 0, "E14"),
    ("P999", "Ghost", 1, False, 1, 0, "E98"),
]

# Each run updates a product in B1 and deletes it in B3. Run 1 is valid, run 2 is missing the delete
# from its state and ledger, and run 3 has corrupt state, ledger and receipt rows.
EVENTS = [
    ("E1", "B1", "P1", "U", 110, 0, "Mug", 6),
    ("E2", "B3", "P1", "D", 120, 0, None, None),
]
RUNS = {
    "stored_base": [(run, "P1", "Mug", 5, 100) for run in (1, 2, 3)],
    "stored_events": [(run, *event) for run in (1, 2, 3) for event in EVENTS],
    "stored_state": [
        (1, "P1", None, None, True, 120, 0, "E2"),
        (2, "P1", "Mug", 6, False, 110, 0, "E1"),
        *[(3, "P1", "Mug", Decimal("-1.00"), True, 120, 0, "E2")] * 2,
    ],
    "stored_ledger": [
        (1, "E1", "B1", "P1", "APPLY", "E1", 100, 0, "BASE-P1"),
        (1, "E2", "B3", "P1", "APPLY", "E2", 110, 0, "E1"),
        (2, "E1", "B1", "P1", "APPLY", "E1", 100, 0, "BASE-P1"),
        (3, "E1", "B1", "P1", "apply", "E1", 100, None, "BASE-P1"),
        (3, "E2", "B3", "P1", "STALE", "E2", 110, 0, "E1"),
    ],
    "stored_receipts": [
        *((run, "B1", 1, 1, 0, 0, 1, 1, 0) for run in (1, 2, 3)),
        *((run, "B2", int(run == 3), 0, 0, 0, 1, 1, 0) for run in (1, 2, 3)),
        *((run, "B3", 1, 1, 0, 0, 1, 0, 1) for run in (1, 2, 3)),
    ],
}

LF, CRLF = (sha256(content).hexdigest() for content in (b"x\n", b"x\r\n"))
FOLDERS = {
    "handover_files": [
        (1, "a", b"x\n"),
        (2, "a", b"x\r\n"),
        (3, "a", b"x\n"),
        (4, "b", b"x\n"),
    ],
    "handover_manifest": [(1, "a", LF), (2, "a", LF), (3, "a", None), (4, "a", LF)],
}

EXPECTED = {
    "baseline_violations": "P900,DUPLICATE_KEY,2 | P900,NAME,1 | P900,PRICE,1",
    "event_violations": "19,BATCH,E20 | 20,PRODUCT_ID,E01 | 20,OP,E01",
    "undeclared_batches": "b2,1,1,19,19",
    "unrecovered_events": "E20,1,19,b2,P100",
    "redelivered_ids": "E02,3,3,1,16,B1 | E03,2,1,2,17,B1 | E14,2,1,15,18,B3",
    "conflicting_redeliveries": "7,E02,1,source_lsn;event_seq;price | 18,E14,15,price",
    "redelivery_ages": "0,2 | 1,1 | 2,1",
    "redelivery_impact": "P800,E14,150,Sample,0.00,E14,150,Sample,9.00",
    "state_counts": "8,7,1",
    "decision_counts": "APPLY,8 | STALE,4 | SUPERSEDED_IN_BATCH,3",
    "product_history": """
        P100,1,BASE-P100,100,110,Kettle,10.00,false,false
        P100,2,E01,110,110,Kettle,11.00,false,false
        P100,3,E02,110,110,Kettle,12.00,false,false
        P100,4,E19,110,,Kettle,13.00,false,true
        P200,1,BASE-P200,100,115,Lamp,20.00,false,false
        P200,2,E08,115,120,Lamp,21.00,false,false
        P200,3,E03,120,140,,,true,false
        P200,4,E12,140,,台灯,22.00,false,true
        P300,1,E05,80,90,Mug,3.00,false,false
        P300,2,E04,90,95,Mug,4.00,false,false
        P300,3,E13,95,100,,,true,false
        P300,4,BASE-P300,100,,Mug,5.00,false,true
        P400,1,BASE-P400,100,100,Desk,80.00,false,false
        P400,2,E10,100,100,Desk,82.00,false,false
        P400,3,E9,100,,Desk,81.00,false,true
        P500,1,BASE-P500,100,,Chair,40.00,false,true
        P600,1,E06,105,,"Pen, blue",1.01,false,true
        P700,1,E11,125,130,Rug,30.00,false,false
        P700,2,E07,130,,,,true,true
        P800,1,E14,150,,Sample,0.00,false,true""",
    "change_feed": """
        B1,P100,E02,UPDATE,Kettle,10.00,Kettle,12.00 | B1,P200,E03,DELETE,Lamp,20.00,,
        B1,P600,E06,INSERT,,,"Pen, blue",1.01 | B1,P700,E07,TOMBSTONE,,,,
        B2,P400,E9,UPDATE,Desk,80.00,Desk,81.00 | B3,P100,E19,UPDATE,Kettle,12.00,Kettle,13.00
        B3,P200,E12,REVIVE,,,台灯,22.00 | B3,P800,E14,INSERT,,,Sample,0.00""",
    "batch_backout": "P600,,,,,,,B1,E06 | P700,Rug,30.00,false,125,0,E11,B1,E07",
    "log_compaction": """
        E19,B3,P100,U,110,1,Kettle,13.00,12 | E12,B3,P200,I,140,0,台灯,22.00,13
        E9,B2,P400,I,100,0,Desk,81.00,9 | E06,B1,P600,U,105,0,"Pen, blue",1.01,5
        E07,B1,P700,D,130,0,,,6 | E14,B3,P800,I,150,0,Sample,0.00,15""",
    "catalog_as_of_batch": """
        P100,Kettle,12.00,false,110,1,E02 | P200,,,true,120,0,E03
        P300,Mug,5.00,false,100,0,BASE-P300 | P400,Desk,81.00,false,100,0,E9
        P500,Chair,40.00,false,100,0,BASE-P500 | P600,"Pen, blue",1.01,false,105,0,E06
        P700,,,true,130,0,E07""",
    "state_version_diff": """
        BEFORE,P100,Kettle,10.00,false,100,0,BASE-P100 | AFTER,P100,Kettle,13.00,false,110,1,E19
        BEFORE,P200,Lamp,20.00,false,100,0,BASE-P200 | AFTER,P200,台灯,22.00,false,140,0,E12
        BEFORE,P400,Desk,80.00,false,100,0,BASE-P400 | AFTER,P400,Desk,81.00,false,100,0,E9
        AFTER,P600,"Pen, blue",1.01,false,105,0,E06 | AFTER,P700,,,true,130,0,E07
        AFTER,P800,Sample,0.00,false,150,0,E14""",
    "mirror_drift": """
        P100,BEHIND,E19,E02 | P200,BEHIND,E12,E03 | P300,DIVERGED,BASE-P300,BASE-P300
        P400,AHEAD,E9,E99 | P600,MISSING,E06, | P700,BEHIND,E07,E11 | P999,EXTRA,,E98""",
    "mirror_sync": """
        P100,UPDATE,Kettle,13.00 | P200,INSERT,台灯,22.00 | P300,UPDATE,Mug,5.00
        P600,INSERT,"Pen, blue",1.01 | P700,DELETE,, | P999,DELETE,,""",
    "mirror_catch_up": """
        P100,Kettle,13.00,false,110,1,E19,UPDATED | P200,台灯,22.00,false,140,0,E12,UPDATED
        P300,Mug,6.00,false,100,0,BASE-P300,KEPT | P400,Desk,81.00,false,200,0,E99,KEPT
        P500,Chair,40.00,false,100,0,BASE-P500,KEPT | P600,"Pen, blue",1.01,false,105,0,E06,INSERTED
        P700,,,true,130,0,E07,UPDATED | P800,Sample,0.00,false,150,0,E14,KEPT
        P999,Ghost,1.00,false,1,0,E98,KEPT""",
    "batch_ranking": """
        E01,B1,P100,2,2,E02 | E02,B1,P100,1,2,E02 | E03,B1,P200,1,1,E03 | E04,B1,P300,1,2,E04
        E05,B1,P300,2,2,E04 | E06,B1,P600,1,1,E06 | E07,B1,P700,1,1,E07 | E08,B2,P200,1,1,E08
        E9,B2,P400,1,2,E9 | E10,B2,P400,2,2,E9 | E11,B2,P700,1,1,E11 | E19,B3,P100,1,1,E19
        E12,B3,P200,1,1,E12 | E13,B3,P300,1,1,E13 | E14,B3,P800,1,1,E14""",
    "lost_event_reasons": """
        E01,P100,SUPERSEDED_IN_BATCH,E02,event_seq,0 | E04,P300,STALE,BASE-P300,source_lsn,10
        E05,P300,SUPERSEDED_IN_BATCH,E04,source_lsn,10 | E08,P200,STALE,E03,source_lsn,5
        E10,P400,SUPERSEDED_IN_BATCH,E9,event_id,0 | E11,P700,STALE,E07,source_lsn,5
        E13,P300,STALE,BASE-P300,source_lsn,5""",
    "tombstone_report": "P200,1,1,1,false | P700,1,1,0,true",
    "tombstone_ages": "1,2",
    "op_state_matrix": """
        B1,U,LIVE,SUPERSEDED_IN_BATCH,2 | B1,U,LIVE,APPLY,1 | B1,U,LIVE,STALE,1 | B1,D,LIVE,APPLY,1
        B1,U,ABSENT,APPLY,1 | B1,D,ABSENT,APPLY,1 | B2,U,TOMBSTONE,STALE,1 | B2,I,LIVE,APPLY,1
        B2,U,LIVE,SUPERSEDED_IN_BATCH,1 | B2,I,TOMBSTONE,STALE,1 | B3,U,LIVE,APPLY,1
        B3,I,TOMBSTONE,APPLY,1 | B3,D,LIVE,STALE,1 | B3,I,ABSENT,APPLY,1""",
    "position_ties": "P100,110,1,2,E19,false,true | P400,100,0,3,E9,true,true",
    "batch_lateness": "B1,7,1,80,130,10 | B2,4,3,100,125,5 | B3,4,0,95,150,",
    "hot_products": """
        P100,1,3,2,0,1 | P200,2,3,2,1,0 | P300,3,3,0,2,1 | P400,4,2,1,0,1 | P700,5,2,1,1,0
        P600,6,1,1,0,0 | P800,7,1,1,0,0""",
    "state_shape_violations": "3,P1,TOMBSTONE_PAYLOAD,2 | 3,P1,NEGATIVE_PRICE,2",
    "ledger_shape_violations": "3,E1,DECISION,1 | 3,E1,HALF_POSITION,1",
    "receipt_shape_violations": "3,B2,EVENT_SUM,1",
    "stored_key_duplicates": "stored_state,3,P1,2,1",
    "ledger_event_links": "2,E2,UNDECIDED,0",
    "audit_winners": "2,B3,P1,E2,0,0 | 3,B1,P1,E1,0,0",
    "audit_decisions": "3,E2,STALE,APPLY",
    "audit_prior_positions": "3,E1,100,,BASE-P1,100,0,BASE-P1",
    "audit_state": "3,P1,DIFFERENT,BASE-P1",
    "audit_receipts": """
        2,B3,raw_events,1,0 | 2,B3,applied,1,0 | 2,B3,active_rows,0,1 | 2,B3,deleted_rows,1,0
        3,B1,applied,1,0 | 3,B2,raw_events,1,0
        3,B3,applied,1,0 | 3,B3,stale,0,1 | 3,B3,active_rows,0,1 | 3,B3,deleted_rows,1,0""",
    "run_reconciliation": "1,3,0,0,0,OK | 2,3,2,1,0,DAMAGED | 3,3,3,4,2,DAMAGED",
    "stored_repeat_drift": "1,0,0,false,true | 2,1,1,false,false",
    "rebuild_damaged_runs": "2,P1,,,true,120,0,E2 | 3,P1,,,true,120,0,E2",
    "constrained_commit": "1,0,0,0,0,true,8 | 2,0,0,0,0,true,7 | 3,0,2,1,0,false,0",
    "resent_handovers": "2,1,false | 3,1,true",
    "file_digest_audit": f"""
        2,a,CHANGED,{LF},{CRLF},3 | 3,a,UNVERIFIED,,{LF},2
        4,a,MISSING,{LF},, | 4,b,UNEXPECTED,,{LF},2""",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "base_catalog": sample.parse_records(BASELINE),
        "cdc_events": [
            (index, *record) for index, record in enumerate(sample.parse_records(LOG))
        ],
        "batch_plan": [("B1", 1), ("B2", 2), ("B3", 3)],
        "mirror_state": MIRROR,
    }
    return odd_data.write_folder(
        tmp_path_factory.mktemp("by_hand"), tables | RUNS | FOLDERS
    )


def parse_expected_rows(text):
    lines = (line.strip() for line in text.strip().replace(" | ", "\n").splitlines())
    return sorted(map(tuple, csv.reader(lines)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    assert sample.to_report_rows(
        get_builtin_jobs()[name](spark, folder)
    ) == parse_expected_rows(EXPECTED[name])


def test_catalog_at_lsn_includes_stale_events(spark, folder):
    catalog = get_builtin_jobs()["catalog_at_lsn"](spark, folder, 90)
    assert sample.to_report_rows(catalog) == parse_expected_rows(
        "P300,Mug,4.00,false,90,0,E04"
    )
