"""Jobs of the warehouse: silver cleaning, gold modelling, reports, checks and refreshes."""
