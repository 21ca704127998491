WITH runs AS (
  SELECT * FROM patient_changes
  QUALIFY row_number() OVER (PARTITION BY created_at, patient_id ORDER BY change_id DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1
         OR patient_name IS DISTINCT FROM lag(patient_name) OVER w
         OR patient_contact_number IS DISTINCT FROM lag(patient_contact_number) OVER w
         OR patient_email_id IS DISTINCT FROM lag(patient_email_id) OVER w
         OR patient_address IS DISTINCT FROM lag(patient_address) OVER w AS opens
  FROM runs WINDOW w AS (PARTITION BY patient_id ORDER BY created_at)
)
SELECT patient_id, patient_name, patient_contact_number, patient_email_id, patient_address,
       created_at AS valid_from, lead(created_at) OVER (PARTITION BY patient_id ORDER BY created_at) AS valid_to
FROM marked WHERE opens
