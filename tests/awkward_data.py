"""Small edge-case datasets for every input table.

All patients, drugs and malformed files are synthetic test data.
"""

from datetime import datetime, timedelta

EARLY = datetime(2023, 1, 2, 0, 0)
# 02:30 falls in the DST gap on this date, so it does not exist in the test session's time zone.
DST_TRANSITION = datetime(2023, 9, 24, 2, 30)
CUTOFF = datetime(2024, 7, 1, 0, 0)
LATE = datetime(2024, 12, 29, 23, 59)
WEEK = timedelta(hours=168)
HOUR = timedelta(hours=1)

_REGULAR_PATIENT_IDS = [f"r{number}" for number in range(12)]

PATIENTS = [
    ("p1", "M", "1950-01-01 00:00:00"),
    ("p1", "M", "1950-01-01 00:00:00"),
    ("p2", "F", "2000-01-01"),
    ("p3", "m", "2023-01-03T00:00:00"),
    ("never admitted", "F", "1970-03-15"),
    ("p5", "M", "unknown"),
    ("two sexes", "M", "1980-01-01"),
    ("two sexes", None, "1680-01-01"),
    ("born late", "M ", "2123-01-01"),
    ("born late or unknown", "", "2123-01-01"),
    ("born late or unknown", "U", "1999-02-30"),
    ("no terms", "F", "1990-1-1 00:00:00"),
    ("", "M", " 1990-01-01"),
    ("cash$id", "F", None),
    ("p7", "F", ""),
]

ADMISSIONS = [
    ("p1", "2023-01-01 23:30:00", 1, LATE),
    ("p1", "2023-01-01 23:30:00", 1, LATE),
    ("p1", "2009-06-01", 2, EARLY),
    ("p2", "2009-12-29 00:00:00", 3, EARLY),
    ("p3", "2023-01-02 23:00:00", 4, EARLY),
    ("p5", "2023-01-02", 5, CUTOFF),
    ("two sexes", "2024-12-29T01:00:00", 6, EARLY),
    ("born late", "2023-01-02", 7, EARLY),
    ("born late or unknown", "2023-01-02", 8, EARLY),
    ("no terms", None, 9, EARLY),
    ("", "02/01/2023", 10, EARLY),
    ("cash$id", "", 11, LATE),
    ("unregistered", "2023-01-02", 12, EARLY),
    ("p7", "2023-13-01", 13, EARLY),
]

DIAGNOSES = [
    ("p1", "486", 1, EARLY, EARLY),
    ("p1", "486", 1, EARLY, EARLY),
    ("p1", "486", 1, EARLY + 24 * HOUR, LATE),
    ("p1", "4280", 2, EARLY - WEEK, EARLY),
    ("p1", "4861", None, EARLY, EARLY),
    ("p2", "V5861", 3, EARLY, EARLY),
    ("p2", "008", 3, None, EARLY),
    ("p2", "42.80", 99, EARLY, CUTOFF),
    ("p3", "", 4, EARLY + 47 * HOUR, EARLY + 47 * HOUR + WEEK),
    ("p3", "486", 4, EARLY + 48 * HOUR, EARLY + 49 * HOUR + WEEK),
    ("p3", None, 4, EARLY, EARLY),
    ("never admitted", "486", None, None, EARLY),
    ("p5", "311", 5, DST_TRANSITION, DST_TRANSITION + HOUR),
    ("p5", "311", 5, EARLY, LATE),
    ("p5", "09", 5, EARLY, EARLY),
    ("p5", "0999", 5, EARLY, EARLY),
    ("p5", "102", 5, EARLY, EARLY),
    ("two sexes", "486", 6, LATE, EARLY),
    ("two sexes", "486", 6, LATE, LATE),
    ("two sexes", "both", 6, EARLY, EARLY),
    ("unregistered", " 4280", 1, EARLY, EARLY),
    ("", "1010", 10, EARLY, EARLY),
    ("cash$id", "311", 11, DST_TRANSITION, DST_TRANSITION),
    *(
        (patient_id, code, None, EARLY, EARLY)
        for patient_id in _REGULAR_PATIENT_IDS[:7]
        for code in ("700", "701", "702", "703")
    ),
    *(
        (patient_id, "311", None, CUTOFF, CUTOFF)
        for patient_id in _REGULAR_PATIENT_IDS[1:9]
    ),
]

PRESCRIPTIONS = [
    ("p1", "Aspirin", 1, EARLY - HOUR, EARLY),
    ("p1", "ASPIRIN", 1, EARLY + HOUR, LATE),
    ("p1", "Antidote", 1, LATE, LATE),
    ("p2", "Aspirin ", 3, EARLY, EARLY),
    ("p2", 'Saline, 2" Flush\\', 3, EARLY, EARLY),
    ("p2", "4862", 3, EARLY, EARLY),
    ("p2", "4861", 3, EARLY, EARLY),
    ("p3", "two\nlines", 4, EARLY, EARLY),
    ("p3", "carriage\rreturn", 4, EARLY, EARLY),
    ("p3", "both\r\nendings", 4, EARLY, EARLY),
    ("p3", "$4 PLAN", 4, None, EARLY),
    ("p5", "FFP", 5, EARLY, EARLY),
    ("p5", "ÉLIXIR Ü", 5, EARLY, EARLY),
    ("p5", None, 5, EARLY, EARLY),
    # These two values sort in opposite orders by UTF-16 code unit and by code point.
    ("p5", "～", 5, EARLY, EARLY),
    ("p5", "\U0001f48a", 5, EARLY, EARLY),
    ("two sexes", "BOTH", 6, EARLY, LATE),
    ("two sexes", "Age", 6, EARLY, EARLY),
    ("born late", "", 7, None, LATE),
    ("born late", '""', 7, EARLY, EARLY),
    ("#hash", "null", None, EARLY, EARLY),
    ("p7", "mix " + "x, " * 3000, 13, EARLY, EARLY),
    *(
        (patient_id, "Aspirin", None, EARLY, EARLY)
        for patient_id in _REGULAR_PATIENT_IDS
    ),
    *(
        (patient_id, "Tonic", None, EARLY, LATE)
        for patient_id in _REGULAR_PATIENT_IDS[3:]
    ),
]

ANCHORS = [
    ("Marsh lung", "486"),
    ("Marsh lung", ""),
    ("Marsh lung", "480"),
    ("marsh Lung ", "486"),
    ("Heart, failing (any/all)", "428.0"),
    ("Heart, failing (any/all)", "V58.61"),
    ("Mood", "311"),
    ("Mood", "ffp"),
    ("Mood", "008"),
    ("Mood", "FFP"),
    ("Range", "094-101"),
    ("Range", "1-22"),
    ("Range", "9-1"),
    ("Nobody's", "no such thing"),
]

ANCHOR_EDITS = [
    (5, "Marsh lung", "486", "remove"),
    (1, "Marsh lung", "486", "add"),
    (9, "Marsh lung", "486", "comment"),
    (2, "Mood", "ffp", "remove"),
    (3, "Mood", "008", "remove"),
    (4, "Mood", "008", "add"),
    (6, "New", "aspirin", "add"),
    (7, "marsh Lung ", "486", "Remove"),
    (8, "Absent", "x", "remove"),
]

IMPORTED_WEIGHTS = [
    ("Marsh lung", 0, "486", 9.0),
    ("Marsh lung", 1, "aspirin", 0.1),
    ("Marsh lung", 2, "aspirin", 0.2),
    ("Marsh lung", 3, "tonic", -0.3),
    ("Marsh lung", 4, None, 5.0),
    ("Marsh lung", 5, "Age", -0.01),
    ("Marsh lung", 6, "antidote", -4.0),
    ("Marsh lung", 7, "4280", 0.2),
    ("Mood", 0, "～", 1.0),
    ("Mood", 1, "\U0001f48a", 1.0),
    ("Mood", 2, "102", 1.0),
    ("Mood", 3, "Sex", 1.0),
    ("Mood", 4, "700", 0.0000004),
    ("Mood", 5, "both", 50.0),
    ("marsh Lung ", 0, "486", 1.0),
    ("Range", 0, "0999", -800.0),
    ("Not in the dictionary", 0, "Sex", 0.5),
]

_LINES = [
    *(
        "e1$486$1.0",
        "e1$486$1.0",
        "e1$aspirin$1.0$extra",
        "e1$Age$7",
        "e1$Age$3.0",
        "e1$Sex$0.0",
    ),
    *(
        "e2$$1.0",
        "e2$311$ +1.E0 ",
        "e2$tonic$.5$$",
        "$only there$2e-3",
        "e3$Aspirin$1",
        "e3$zero$-0.0",
    ),
    *("", "$", "$$$", "e4", "e4$486", "e4$486$", "e4$486$$"),
    *(
        "e5$a$b$1.0",
        "e5$486$$1.0",
        "e5$x$NaN",
        "e5$x$Infinity",
        "e5$x$1d",
        "e5$x$0x1",
        "e5$x$1e",
        "e5$x$.",
    ),
    *("e5$x$\t1", "e5$x$١", "e5$x$1\r", "e6$carriage\rreturn$1"),
]
FEATURE_LINES = list(enumerate(_LINES))

EXTRACT_FILES = [
    (
        "a/admissions.csv",
        'Ward,ADMITTIME,"subject_id"\r\n"East, ""A""",2023-01-01, p1 \r\n\r\n,,\r\nx,y',
    ),
    (
        "a/patients",
        "subject_id,gender,dob,gender\np1,M,1950-01-01,F\np1,M,1950-01-01,F\np1,M,1950,F,extra\n",
    ),
    (
        "a/late-diagnostics.csv",
        'subject_id,icd9_code\n"p1,486\np1,4"86\np1,"486"x\np1,""\n \n"",""""\n',
    ),
    (
        "a/prescriptions.csv",
        'subject_id,drug\np1,"'
        + 'a ""b"", ' * 5000
        + '"\np2,back\\slash\np3,cr\rinside\r',
    ),
    ("b/prescriptions.csv", "subject_id,medicine\np1,aspirin\n"),
    ("c/prescriptions.csv", 'subject_id,drug,"ward\np1,aspirin,x\n'),
    ("d/prescriptions.csv", "subject_id,drug"),
    ("e/prescriptions.csv", ""),
    ("f/prescriptions.csv", "\nsubject_id,drug\np1,aspirin\n"),
    ("g/prescriptions.csv", "subject_id, drug\np1,aspirin\n"),
    ("a/Patients.csv", "subject_id,gender,dob\np1,M,1950-01-01\n"),
    ("a/patients (1).csv", "subject_id,gender,dob\np1,M,1950-01-01\n"),
    ("a/patients.csv.bak", "subject_id\np1\n"),
    ("a/patients.csv~", "subject_id\np1\n"),
    ("a/patients.csv.csv", "subject_id\np1\n"),
    ("a/épatients.csv", "subject_id,gender,dob\np1,M,1950-01-01\n"),
]

EDGE_CASE_TABLES = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "diagnoses": DIAGNOSES,
    "prescriptions": PRESCRIPTIONS,
    "anchors": ANCHORS,
    "anchor_edits": ANCHOR_EDITS,
    "imported_weights": IMPORTED_WEIGHTS,
    "feature_lines": FEATURE_LINES,
    "extract_files": EXTRACT_FILES,
}
