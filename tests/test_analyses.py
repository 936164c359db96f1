"""Warehouse analyses on a few built rows, with results worked out by hand."""

from __future__ import annotations

from carelake.operators import analyses

ADMISSIONS = [  # encounter, patient, specialty, stay, inpatient visits, outcome
    (1, 10, "Cardiology", 2, 0, "<30"), (2, 10, "Cardiology", 4, 1, "NO"), (3, 10, None, 6, 2, ">30"), (4, 11, "Surgery", 8, 0, "<30"),
]


def test_rates_and_stays(spark):
    admission = spark.createDataFrame(
        ADMISSIONS, "encounter_id long, patient_nbr long, medical_specialty string, time_in_hospital long, number_inpatient long, readmitted string")
    patients = spark.createDataFrame([(10, "[50-60)", "Male"), (11, None, "Female")], "patient_nbr long, age string, gender string")
    assert [tuple(r) for r in analyses.rate_by_specialty(admission).collect()] == [("Cardiology", 2, 0.5), (None, 1, 0.0), ("Surgery", 1, 1.0)]
    assert [tuple(r) for r in analyses.rate_by_age(admission, patients).collect()] == [(None, 1, 1.0), ("[50-60)", 3, 1 / 3)]
    assert [tuple(r) for r in analyses.rate_by_gender(admission, patients).collect()] == [("Female", 1, 1.0), ("Male", 3, 1 / 3)]
    assert [tuple(r) for r in analyses.stay_by_outcome(admission).collect()] == [("<30", 5.0, 2), (">30", 6.0, 1), ("NO", 4.0, 1)]
    assert [tuple(r) for r in analyses.repeat_patients(admission).collect()] == [(10, 3, 3, 1 / 3)]


def test_diagnoses_stays_and_admission_types(spark):
    rows = [  # encounter, patient, diagnosis, admission type, stay, inpatient visits, outcome
        (1, 10, "250", 1, 2, 0, "<30"), (2, 10, "250", 1, 7, None, "NO"), (3, 11, "428", 2, 3, 2, "<30"),
        (4, 11, "428", None, None, 1, None), (5, 12, None, 2, 9, 3, ">30"),
    ]
    admission = spark.createDataFrame(rows, "encounter_id long, patient_nbr long, diag_1 string, admission_type_id long, "
                                            "time_in_hospital long, number_inpatient long, readmitted string")
    assert [tuple(r) for r in analyses.rate_by_diagnosis(admission, min_support=2).collect()] == [("250", 2, 0.5), ("428", 2, 0.5)]
    assert [tuple(r) for r in analyses.rate_by_diagnosis(admission, min_support=1, top_n=1).collect()] == [("250", 2, 0.5)]
    assert tuple(analyses.stay_summary(admission).first()) == (5.25, 2, 9)
    assert [r.encounter_id for r in analyses.heuristic_high_risk(admission).collect()] == [5, 3, 2]
    assert [tuple(r) for r in analyses.admission_type_impact(admission).collect()] == [(1, 2, 0.5, 4.5), (2, 2, 0.5, 6.0), (None, 1, 0.0, None)]


def test_analyses_that_join_facts(spark):
    admission = spark.createDataFrame(ADMISSIONS, "encounter_id long, patient_nbr long, medical_specialty string, time_in_hospital long, "
                                                  "number_inpatient long, readmitted string")
    patients = spark.createDataFrame([(10, "[50-60)", "Male"), (11, None, "Female")], "patient_nbr long, age string, gender string")
    lab = spark.createDataFrame([(1, 50, ">8"), (2, 49, None), (3, None, None), (4, 70, "Norm")], "encounter_id long, num_lab_procedures long, a1cresult string")
    medication = spark.createDataFrame([(1, "Up"), (2, "No"), (3, "No"), (4, None)], "encounter_id long, insulin string")
    assert [tuple(r) for r in analyses.rate_by_insulin(admission, medication).collect()] == [("No", 2, 0.0), (None, 1, 1.0), ("Up", 1, 1.0)]
    assert [tuple(r) for r in analyses.rate_by_lab_intensity(admission, lab).collect()] == [("high", 2, 1.0), ("low", 2, 0.0)]
    joined = analyses.patient_lab_med_join(admission, patients, lab, medication, n=2).collect()
    assert [tuple(r) for r in joined] == [("[50-60)", "Male", 2, 50, ">8", "Up", "<30", 1), ("[50-60)", "Male", 4, 49, None, "No", "NO", 2)]
