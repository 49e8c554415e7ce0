-- What each account's JSON columns say about it.
SELECT id AS account_id, helper_id, vehicle,
    coalesce((try_cast(permissions AS JSON) ->> '$.admin') = 'true', false) AS is_admin,
    (try_cast(application_data AS JSON) ->> '$.applicant.data.drivers_license_number')
        IS NOT NULL AS has_licence,
    vehicle_insurance_approved_by_id IS NOT NULL AS insurance_approved
FROM accounts
