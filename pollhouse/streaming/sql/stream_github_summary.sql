-- The drained stream gives what the batch job does.
SELECT * FROM $mart_github_summary
