-- The register after both merges, without the ids of new rows.
with after_bonds as materialized $bond_merge, target as (select * from after_bonds)
select * from $shares_merged_into_target
