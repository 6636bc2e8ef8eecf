"""Plans: jobs and reports that read the review tables of a dataset folder
and compose the operators into answers, written outputs and runs."""
