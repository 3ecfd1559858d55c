SELECT request_id, fields['/forename'] AS forename, fields['/surname'] AS surname, born AS date_of_birth, nino,
    fields['/contactDetails/address1'] AS address1, fields['/contactDetails/address2'] AS address2,
    fields['/contactDetails/address3'] AS address3, fields['/contactDetails/address4'] AS address4,
    fields['/contactDetails/address5'] AS address5, fields['/contactDetails/postcode'] AS postcode,
    fields['/contactDetails/countryCode'] AS country_code, email, fields['/contactDetails/phoneNumber'] AS phone_number,
    fields['/contactDetails/communicationPreference'] AS communication_preference,
    fields['/registrationChannel'] AS registration_channel, fields['/nbaDetails/sortCode'] AS sort_code,
    fields['/nbaDetails/accountNumber'] AS account_number, fields['/nbaDetails/rollNumber'] AS roll_number,
    fields['/nbaDetails/accountName'] AS account_name, fields['/version'] AS version, fields['/systemId'] AS system_id
FROM applications JOIN screened USING (request_id)
WHERE fields IS NOT NULL
