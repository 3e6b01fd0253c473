-- Forecast-based VFR rows of sectors without instrument flight, every criterion false.
WITH @decoded@,
@latest@,
@daylight@,
@forecasts@,
@weather@,
@flags@,
@roles@,
@vfr0@,
@conf@,
@with_taf@,
@non_ifr@
SELECT sector, time, month, hour, vfr_label, night, ifr_limit, alternate, t7, alternate7, t2, alternate2, cld_break, cld_break_apch, onscene_vfr, apch_min FROM non_ifr
