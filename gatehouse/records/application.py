"""The savings application's schema, per-field cleansing functions and provider validation rules."""

from gatehouse.functions.text import clean, compact, country_code, sort_code
from gatehouse.records.rules import FieldRule
from gatehouse.records.shape import Date, ObjectField, TextField

CONTACT_DETAILS = (
    TextField("address1"),
    TextField("address2"),
    TextField("address3", required=False),
    TextField("address4", required=False),
    TextField("address5", required=False),
    TextField("postcode"),
    TextField("countryCode", required=False),
    TextField("email", required=False),
    TextField("phoneNumber", required=False),
    TextField("communicationPreference"),
)

BANK_DETAILS_FIELDS = (
    TextField("sortCode"),
    TextField("accountNumber"),
    TextField("rollNumber", required=False),
    TextField("accountName"),
)

# Fields are listed in serialisation order, which canonical JSON preserves.
APPLICATION_FIELDS = (
    TextField("forename"),
    TextField("surname"),
    Date("dateOfBirth"),
    TextField("nino"),
    ObjectField("contactDetails", CONTACT_DETAILS),
    TextField("registrationChannel"),
    ObjectField("nbaDetails", BANK_DETAILS_FIELDS, required=False),
    TextField("version", required=False),
    TextField("systemId", required=False),
)

BANK_DETAILS_CLEANERS = {
    "sortCode": sort_code,
    "accountNumber": compact,
    "rollNumber": compact,
    "accountName": clean,
}

# Cleansing function for each field. Unlisted fields pass through unchanged.
APPLICATION_CLEANERS = {
    "forename": clean,
    "surname": clean,
    "nino": compact,
    "contactDetails": {
        "address1": clean,
        "address2": clean,
        "address3": clean,
        "address4": clean,
        "address5": clean,
        "postcode": compact,
        "countryCode": country_code,
        "communicationPreference": compact,
    },
    "registrationChannel": compact,
    "nbaDetails": BANK_DETAILS_CLEANERS,
}

# The account provider's constraints on normalised fields: path, min and max length in code points, pattern.
FIELD_RULES = (
    FieldRule("/forename", 1, 26),
    FieldRule("/surname", 1, 300),
    FieldRule(
        "/nino", 9, 9, "^([A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z][0-9]{6}[A-D]|XX999999X)$"
    ),
    FieldRule("/contactDetails/address1", None, 35),
    FieldRule("/contactDetails/address2", None, 35),
    FieldRule("/contactDetails/address3", None, 35),
    FieldRule("/contactDetails/address4", None, 35),
    FieldRule("/contactDetails/address5", None, 35),
    FieldRule("/contactDetails/postcode", None, 10),
    FieldRule("/contactDetails/countryCode", 2, 2, "[A-Z]{2}"),
    FieldRule("/contactDetails/email", None, 254, "^.{1,64}@.{1,252}$"),
    FieldRule("/contactDetails/phoneNumber", None, 15),
    FieldRule("/contactDetails/communicationPreference", 2, 2, "00|02"),
    FieldRule("/registrationChannel", None, 10, "^(online|callCentre)$"),
    FieldRule("/nbaDetails/sortCode", 8, 8, "^[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
    FieldRule("/nbaDetails/accountNumber", 1, 8, "^[0-9]{1,8}$"),
    FieldRule("/nbaDetails/rollNumber", 4, 18, "^[0-9A-Za-z/.-]{4,18}$"),
    FieldRule("/nbaDetails/accountName", 2, 35),
    FieldRule("/version", 1, 6),
    FieldRule("/systemId", 1, 20),
)

MIN_BIRTH_YEAR = 1800
