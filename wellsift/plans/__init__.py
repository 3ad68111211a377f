"""Pipeline stages from raw records to a submission: cleaning, transformation and modelling."""
