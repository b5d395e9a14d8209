WITH measured AS (
    SELECT 'booking_feed' AS table_name, message_id, unnest([
        ('pax', abs(pax::HUGEINT)::VARCHAR, 2),
        ('pax_female', abs(pax_female::HUGEINT)::VARCHAR, 2),
        ('pax_male', abs(pax_male::HUGEINT)::VARCHAR, 2),
        ('amount', abs(amount::HUGEINT)::VARCHAR, 8)]) AS cell
    FROM booking_feed
    UNION ALL
    SELECT 'flight_feed', message_id, unnest([
        ('carrier_id', carrier_id, 3),
        ('aircraft_id', aircraft_id, 7),
        ('origin_id', origin_id, 4),
        ('dest_id', dest_id, 4),
        ('duration', abs(duration::HUGEINT)::VARCHAR, 4),
        ('distance', abs(distance::HUGEINT)::VARCHAR, 4),
        ('seats', abs(seats::HUGEINT)::VARCHAR, 4),
        ('cancelled', abs(cancelled::HUGEINT)::VARCHAR, 1)])
    FROM flight_feed
)
SELECT DISTINCT table_name, message_id, cell[1] AS column_name, length(cell[2])::INT AS actual_size,
       cell[3] AS max_size
FROM measured
WHERE actual_size > max_size
