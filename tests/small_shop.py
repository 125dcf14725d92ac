"""Synthetic CSV exports, small enough to compute every expected result by hand."""

from pathlib import Path

from orderloom.sources.schemas import FILE_POSITION, SOURCE_TABLES

RECORDS = {
    "category_translation": ["arte,art", "brinquedos,toys"],
    "products": [
        "p1,arte,10,20.0,1,100,1,2,3",
        "p2,brinquedos,,,,,,,",
        "p3,jardim,,,,,,,",
        "p4,N/A,,,,,,,",
    ],
    "sellers": ["s1,01037,centro,SP", "s2,20000,rio,RJ"],
    "customers": [
        "c1,u1,20000,rio,RJ",
        "c2,u1,20000,rio,RJ",
        "c3,u2,99999,longe,AC",
        "c4,u3,01037,centro,SP",
    ],
    "geolocation": [
        "01037,-1,0,b,SP",
        "01037,-1,0,a,SP",
        "20000,0,1,rio,RJ",
        "01037,-1,0,b,RJ",
        "01037,3,0,a,SP",
    ],
    "orders": [
        "o1,c1,delivered,2017-01-01 00:00:00,,,2017-01-03 00:00:00,2017-01-03",
        "o2,c2,delivered,2017-01-02 12:00:00,,,2017-01-12 12:00:00,2017-01-12",
        "o3,c3,shipped,2017-02-01 08:00:00,,,,2017-02-20",
        "o4,c4,canceled,2017-02-02 08:00:00,,,,2017-02-20",
    ],
    "order_items": [
        "o1,1,p1,s2,2017-01-02,10.00,1.00",
        "o1,2,p2,s1,2017-01-02,30.00,2.00",
        "o1,3,p2,s1,2017-01-02,30.00,2.00",
        "o2,1,p3,s2,2017-01-03,45.00,5.00",
        "o3,1,p4,s1,2017-02-03,7.00,0.00",
    ],
    "order_payments": [
        "o1,1,card,3,80.00",
        "o1,2,voucher,1,10.00",
        "o1,3,voucher,1,10.00",
        "o2,1,card,1,50.00",
    ],
    "order_reviews": [
        "r1,o1,1,,,2017-01-04,",
        'r2,o2,5,,"fine, ""really""\nfine",2017-01-13,',
        "r1,o1,4,n/a,,2017-01-04,",
        "r3,o2,2,,,2017-01-14,",
    ],
}


def write_exports(output_dir: Path, **extra_records: list[str]) -> str:
    """Write the nine source CSV files, appending any extra records to the named tables."""
    output_dir.mkdir()
    for name, spec in SOURCE_TABLES.items():
        header = ",".join(column for column in spec.columns if column != FILE_POSITION)
        (output_dir / f"{name}.csv").write_text(
            "\n".join([header, *RECORDS[name], *extra_records.get(name, []), ""])
        )
    return str(output_dir)
