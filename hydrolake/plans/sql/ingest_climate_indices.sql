-- Climate indices keyed by station_id.
SELECT ID AS station_id, aridity, p_mean, pet_mean, p_seasonality, frac_snow, high_prec_freq, low_prec_dur
FROM climate_indices
