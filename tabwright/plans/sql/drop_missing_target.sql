SELECT application_id, received_at, defaulted FROM applications WHERE defaulted IS NOT NULL
