-- Every key of an application, with its cleansing and the provider's limits on its length.
SELECT * FROM (VALUES
    ('', 'forename', 'VARCHAR', true, 'clean', 1, 26),
    ('', 'surname', 'VARCHAR', true, 'clean', 1, 300),
    ('', 'dateOfBirth', 'VARCHAR', true, 'date', NULL, NULL),
    ('', 'nino', 'VARCHAR', true, 'compact', 9, 9),
    ('', 'contactDetails', 'OBJECT', true, NULL, NULL, NULL),
    ('/contactDetails', 'address1', 'VARCHAR', true, 'clean', 0, 35),
    ('/contactDetails', 'address2', 'VARCHAR', true, 'clean', 0, 35),
    ('/contactDetails', 'address3', 'VARCHAR', false, 'clean', 0, 35),
    ('/contactDetails', 'address4', 'VARCHAR', false, 'clean', 0, 35),
    ('/contactDetails', 'address5', 'VARCHAR', false, 'clean', 0, 35),
    ('/contactDetails', 'postcode', 'VARCHAR', true, 'compact', 0, 10),
    ('/contactDetails', 'countryCode', 'VARCHAR', false, 'country', 2, 2),
    ('/contactDetails', 'email', 'VARCHAR', false, NULL, 0, 254),
    ('/contactDetails', 'phoneNumber', 'VARCHAR', false, NULL, 0, 15),
    ('/contactDetails', 'communicationPreference', 'VARCHAR', true, 'compact', 2, 2),
    ('', 'registrationChannel', 'VARCHAR', true, 'compact', 0, 10),
    ('', 'nbaDetails', 'OBJECT', false, NULL, NULL, NULL),
    ('/nbaDetails', 'sortCode', 'VARCHAR', true, 'pairs', 8, 8),
    ('/nbaDetails', 'accountNumber', 'VARCHAR', true, 'compact', 1, 8),
    ('/nbaDetails', 'rollNumber', 'VARCHAR', false, 'compact', 4, 18),
    ('/nbaDetails', 'accountName', 'VARCHAR', true, 'clean', 2, 35),
    ('', 'version', 'VARCHAR', false, NULL, 1, 6),
    ('', 'systemId', 'VARCHAR', false, NULL, 1, 20)
) AS shape(parent, key, kind, required, cleansing, min_length, max_length)
