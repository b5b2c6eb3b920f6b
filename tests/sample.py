"""A small synthetic catalog with hand-computed expected results."""

import csv
import json

from tests.model import BASE_HEADER, EVENT_HEADER

CONTRACT = {
    "contract_id": "sample-1",
    "exact_input_files": ["base_catalog.csv", "cdc_contract.json", "cdc_events.csv"],
    "base_headers": BASE_HEADER,
    "event_headers": EVENT_HEADER,
    "batch_order": ["B1", "B2", "B3"],
    "position_order": ["source_lsn", "event_seq", "event_id"],
}

BASELINE = """\
product_id,name,price,base_lsn
P100,Kettle,10.00,100
P200,Lamp,20.00,100
P300,Mug,5.00,100
P400,Desk,80.00,100
P500,Chair,40.00,100
"""

LOG = """\
event_id,batch_id,product_id,op,source_lsn,event_seq,name,price
E01,B1,P100,U,110,0,Kettle,11.00
E02,B1,P100,U,110,1,Kettle,12.00
E03,B1,P200,D,120,0,,
E04,B1,P300,U,90,0,Mug,4.00
E05,B1,P300,U,80,0,Mug,3.00
E06,B1,P600,U,105,0,"Pen, blue",1.005
E07,B1,P700,D,130,0,,
E02,B2,P100,U,999,0,Kettle,99.00
E08,B2,P200,U,115,0,Lamp,21.00
E9,B2,P400,I,100,0,Desk,81.00
E10,B2,P400,U,100,0,Desk,82.00
E11,B2,P700,I,125,0,Rug,30.00
E19,B3,P100,U,110,1,Kettle,13.00
E12,B3,P200,I,140,0,台灯,22.00
E13,B3,P300,D,95,0,,
E14,B3,P800,I,150,0,Sample,0
E02,B3,P100,U,110,1,Kettle,12.00
E03,B1,P200,D,120,0,,
"""

STATE = """\
product_id,name,price,is_deleted,last_lsn,last_seq,last_event_id
P100,Kettle,13.00,false,110,1,E19
P200,台灯,22.00,false,140,0,E12
P300,Mug,5.00,false,100,0,BASE-P300
P400,Desk,81.00,false,100,0,E9
P500,Chair,40.00,false,100,0,BASE-P500
P600,"Pen, blue",1.01,false,105,0,E06
P700,,,true,130,0,E07
P800,Sample,0.00,false,150,0,E14
"""

LEDGER = """\
event_id,batch_id,product_id,decision,winner_event_id,decided_against_lsn,decided_against_seq,\
decided_against_event_id
E01,B1,P100,SUPERSEDED_IN_BATCH,E02,100,0,BASE-P100
E02,B1,P100,APPLY,E02,100,0,BASE-P100
E03,B1,P200,APPLY,E03,100,0,BASE-P200
E04,B1,P300,STALE,E04,100,0,BASE-P300
E05,B1,P300,SUPERSEDED_IN_BATCH,E04,100,0,BASE-P300
E06,B1,P600,APPLY,E06,,,
E07,B1,P700,APPLY,E07,,,
E08,B2,P200,STALE,E08,120,0,E03
E10,B2,P400,SUPERSEDED_IN_BATCH,E9,100,0,BASE-P400
E11,B2,P700,STALE,E11,130,0,E07
E9,B2,P400,APPLY,E9,100,0,BASE-P400
E12,B3,P200,APPLY,E12,120,0,E03
E13,B3,P300,STALE,E13,100,0,BASE-P300
E14,B3,P800,APPLY,E14,,,
E19,B3,P100,APPLY,E19,110,1,E02
"""

RECEIPTS = """\
batch_id,raw_events,applied,stale,superseded,state_rows,active_rows,deleted_rows
B1,7,4,1,2,7,5,2
B2,4,1,2,1,7,5,2
B3,4,3,1,0,8,7,1
"""

LOAD_RECEIPT = """\
source_rows,inserted_unique_events,duplicate_event_ids,duplicate_identity
18,15,3,E02;E03
"""

REPORTS = {
    "catalog_state.csv": STATE,
    "active_catalog.csv": STATE.replace("P700,,,true,130,0,E07\n", ""),
    "decision_ledger.csv": LEDGER,
    "batch_receipts.csv": RECEIPTS,
    "raw_load_receipt.csv": LOAD_RECEIPT,
}


def parse_records(text):
    """Parse CSV text into tuples of strings, skipping the header."""
    return [tuple(record) for record in csv.reader(text.splitlines())][1:]


def to_report_rows(df):
    """Collect a DataFrame as sorted tuples of report-formatted strings."""

    def format_value(value):
        if isinstance(value, bool):
            return str(value).lower()
        return "" if value is None else str(value)

    return sorted(tuple(map(format_value, row)) for row in df.collect())


def files(baseline=BASELINE, log=LOG, **contract_overrides):
    """Return the sample input files as a mapping of paths to bytes, with optional overrides."""
    return {
        "base_catalog.csv": baseline.encode(),
        "cdc_events.csv": log.encode(),
        "cdc_contract.json": json.dumps(
            {**CONTRACT, **contract_overrides}, indent=1
        ).encode(),
    }


def report_files():
    return {name: text.encode() for name, text in REPORTS.items()}


def write_files(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)
