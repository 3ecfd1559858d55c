WITH members AS (
    -- Each present field as the JSON text of its key and value.
    SELECT request_id, operation, map_from_entries(list_transform(
        map_entries(fields),
        lambda field: (split_part(field.key, '/', -1),
            '"' || split_part(field.key, '/', -1) || '":' || to_json(field.value))
    )) AS m
    FROM accepted WHERE operation IN ('create', 'update_email')
)
SELECT request_id, if(operation = 'create', 'POST', 'PUT') AS method,
    '{' || concat_ws(',', m['forename'], m['surname'], m['dateOfBirth'], m['nino'],
        '"contactDetails":{' || concat_ws(',', m['address1'], m['address2'], m['address3'], m['address4'],
            m['address5'],
            m['postcode'], m['countryCode'], m['email'], m['phoneNumber'], m['communicationPreference']) || '}',
        m['registrationChannel'],
        '"nbaDetails":{' || nullif(concat_ws(',', m['sortCode'], m['accountNumber'], m['rollNumber'], m['accountName']),
            '') || '}',
        m['version'], m['systemId']) || '}' AS payload
FROM members
