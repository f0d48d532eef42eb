"""The card-transaction workflow: feed cleaning, star schema, contract checks,
profiles and reports, each as a job that reads named tables from a folder."""
