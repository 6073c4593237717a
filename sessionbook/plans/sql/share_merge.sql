-- The register after the share merge, without the ids of new rows.
with target as $stored_register
select * from $shares_merged_into_target
