import uuid
from datetime import date

import pytest

from intake.plans.patient_counts import load_patient_sketches, monthly_patients


@pytest.mark.parametrize("loads", [[0, 1, 2], [2, 0, 1, 0, 2]])
def test_estimates_stay_within_five_percent_however_files_are_loaded(spark, loads):
    claims = [(p % 3 and str(p % 3), date(2025, 1 + p * n % 4, 1 + n), p * p % 9001) for p in range(4000) for n in range(1, 4)]
    claims = [(npi or None, day, patient) for npi, day, patient in claims] + [("1", None, 5), ("2", date(2025, 1, 9), None)]
    table, schema = f"sketches_{uuid.uuid4().hex}", "provider_npi STRING, service_date_parsed DATE, patient_id BIGINT"
    for load in loads:
        load_patient_sketches(spark.createDataFrame(claims[load::3], schema), table)
    seen = {}
    for npi, day, patient in claims:
        if day:
            seen.setdefault((npi, day.replace(day=1)), set()).add(patient)
    rows = monthly_patients(spark, table).collect()
    assert sorted((str(r.provider_npi), r.month) for r in rows) == sorted((str(n), m) for n, m in seen)
    for r in rows:
        month = len(seen[r.provider_npi, r.month] - {None})
        so_far = len(set().union(*(p for (npi, m), p in seen.items() if npi == r.provider_npi and m <= r.month)) - {None})
        assert abs(r.patients - month) <= 0.05 * month and abs(r.patients_to_date - so_far) <= 0.05 * so_far
