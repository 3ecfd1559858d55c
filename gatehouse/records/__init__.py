"""Record definitions for the gateway: schemas, cleansing functions and field validation rules."""
