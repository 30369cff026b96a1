-- The campaigns that the report follows.
SELECT unnest(['Farm_Visit', 'Guided_Planting', 'Free_Seed_Allocation', 'Corn_Field_Day',
               'Corn_silage_sampling']) AS campaign
